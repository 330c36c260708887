"""Even shards of a corpus by a k-d tree over the documents' metadata.

The documents are split again and again at a weighted median along the dimension in which
they are spread widest, until each part holds its share of the bytes. A median is found from
sums over a thousand intervals, then over those of the interval that holds it. All parts of a
level are cut at once, and the cuts are a table with a row for each part, so the number of
shards may grow with the corpus. Equal texts have one position, that of the first language and
source among them, so they stay together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.operators.hot_keys import join_groups
from skyledger.tables import table_path

#: Intervals to look for a median in at a time.
INTERVALS = 1024
#: A cut may miss its share of a part's bytes by this fraction of the bytes of a shard.
TOLERANCE = 0.001
#: Rows that are numbered by one task.
ROWS_PER_TASK = 50_000

#: What documents are dealt by, and the number of values that each may have.
DIMENSIONS = {"length": 1 << 20, "characters beyond ASCII": 1000, "lang": 1 << 20,
              "source": 1 << 20}


def text_size(text: str = "text") -> Column:
    """Bytes of the text in UTF-8, and one more to end it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _places(documents: DataFrame) -> list[Column]:
    """What a document's positions are made of: ``text`` and ``metadata``, with a ``key`` of the text.

    A dimension's own value fills the high bits; languages and sources are placed by their
    checksum. A checksum of the text and one of the id follow, so that equal texts lie together
    and a large group of them can still be cut.
    """
    value = F.coalesce(F.col("text"), F.lit(""))
    length, size = F.length(value), F.octet_length(value)
    rest = F.shiftleft(F.crc32(value.cast("binary")), 11) \
        + F.xxhash64("doc_id").bitwiseAND((1 << 11) - 1)
    own = [F.least(length, F.lit((1 << 20) - 1)),
           F.floor(F.lit(1000) * (size - length) / F.greatest(size, F.lit(1)))]
    metadata = [F.crc32(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary"))
                .bitwiseAND((1 << 20) - 1) if c in documents.columns else F.lit(0)
                for c in ("lang", "source")]
    return [F.xxhash64(value).alias("key"), rest.alias("rest"),
            F.array(*[v.cast("long") for v in own]).alias("text_places"),
            F.array(*[v.cast("long") for v in metadata]).alias("metadata")]


def _mixed_groups(rows: DataFrame) -> DataFrame:
    """The first metadata of each group of equal texts that have different ones."""
    groups = rows.groupBy("key").agg(F.min("metadata").alias("first"), F.max("metadata").alias("last"))
    return groups.filter(F.col("first") != F.col("last")).select("key", "first")


def _with_positions(rows: DataFrame, mixed: DataFrame) -> DataFrame:
    """Rows with their position along each dimension, where equal texts count as one place.

    They all begin in one part, that of ``shard`` 0.
    """
    places = F.concat("text_places", F.coalesce("first", "metadata"))
    return join_groups(rows, mixed, ["key"], ["doc_id"], "left").withColumn(
        "positions", F.transform(places, lambda p: F.shiftleft(p, 43) + F.col("rest"))) \
        .drop("key", "rest", "text_places", "metadata", "first") \
        .withColumn("shard", F.lit(0).cast("long"))


def _widest(rows: DataFrame) -> DataFrame:
    """For each part with several shards, where to look for its median.

    ``shard, half, dimension, low, high, wanted, share``: the dimension of its widest spread, the
    ends there, the bytes that belong below the cut, and those of one shard.
    """
    dimensions = range(len(DIMENSIONS))
    lows, highs = ([F.col(f"{end}{d}") for d in dimensions] for end in ("low", "high"))
    ends = [f(F.col("positions")[d]).alias(f"{end}{d}") for d in dimensions
            for f, end in ((F.min, "low"), (F.max, "high"))]
    spread = F.array(*[(F.shiftright(high, 43) - F.shiftright(low, 43)) / F.lit(scale)
                       for low, high, scale in zip(lows, highs, DIMENSIONS.values())])
    half = F.expr("shards div 2")
    return rows.filter("shards > 1").groupBy("shard", "shards").agg(F.sum("size").alias("size"), *ends) \
        .withColumn("dimension", (F.array_position(spread, F.array_max(spread)) - 1).cast("int")) \
        .select("shard", half.alias("half"), "dimension",
                F.array(*lows)[F.col("dimension")].alias("low"),
                F.array(*highs)[F.col("dimension")].alias("high"),
                (F.col("size") * half / F.col("shards")).alias("wanted"),
                (F.col("size") / F.col("shards")).alias("share"))


def _narrowed(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``parts`` with the interval that holds each median, and the ``cut`` if it is near enough."""
    at = F.col("positions")[F.col("dimension")]
    upto = Window.partitionBy("shard").orderBy("interval")  # as many rows as intervals at most
    first = F.col("low") + F.col("interval") * F.col("step")
    last = first + F.col("step") - 1
    below, above = F.col("wanted") - (F.col("upto") - F.col("size")), F.col("upto") - F.col("wanted")
    near = (F.least(below, above) <= TOLERANCE * F.col("share")) | (F.col("step") == 1) \
        | (F.col("n") == 1)
    parts = parts.withColumn("step", F.expr(f"(high - low) div {INTERVALS} + 1"))
    return rows.select("shard", "size", "positions").join(F.broadcast(parts), "shard") \
        .withColumn("at", at).filter("at BETWEEN low AND high") \
        .groupBy(*parts.columns, F.expr("(at - low) div step").alias("interval")) \
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")) \
        .withColumn("upto", F.sum("size").over(upto)) \
        .filter((below > 0) & (above >= 0)) \
        .select("shard", "half", "dimension", first.alias("low"), last.alias("high"),
                below.alias("wanted"), "share",
                F.when(near, F.when(below < above, first - 1).otherwise(last)).alias("cut"))


def _medians(rows: DataFrame) -> DataFrame:
    """The cut of each part with several shards: ``shard, half, dimension, cut``."""
    parts, cuts = stored(_widest(rows), "shard-parts"), []
    while not cuts or not parts.isEmpty():
        found = stored(_narrowed(rows, parts), "shard-cuts")
        cuts.append(found.filter("cut IS NOT NULL").select("shard", "half", "dimension", "cut"))
        parts = found.filter("cut IS NULL").drop("cut")
    return reduce(DataFrame.unionAll, cuts)


def _descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rows with the part that they fall into: its first ``shard`` and its number of ``shards``.

    All executors get the cuts: some 30 bytes for each shard at most.
    """
    beyond = F.col("positions")[F.col("dimension")] > F.col("cut")
    return rows.join(F.broadcast(cuts), "shard", "left").withColumns({
        "shard": F.when(beyond, F.col("shard") + F.col("half")).otherwise(F.col("shard")),
        "shards": F.when(beyond, F.col("shards") - F.col("half"))
        .otherwise(F.coalesce("half", "shards"))}).drop("half", "dimension", "cut")


def plan_shards(rows: DataFrame, shards: int) -> tuple[DataFrame, list[DataFrame]]:
    """Rows (``positions, size, shard`` and others) in their final shard, and each level's cuts."""
    rows, levels = rows.withColumn("shards", F.lit(shards).cast("long")), []
    for _ in range((shards - 1).bit_length()):
        levels.append(_medians(rows))
        rows = stored(_descend(rows, levels[-1]), "shard-level")
    return rows, levels


def _measured(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, checksums and positions, and the groups with mixed metadata."""
    rows = stored(documents.select(
        "doc_id", text_size().alias("size"), *_places(documents),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")), "shard-sizes")
    mixed = stored(_mixed_groups(rows), "mixed-groups")
    return stored(_with_positions(rows, mixed), "shard-positions"), mixed


def assign_shards(documents: DataFrame, shards: int | None = None,
                  target_bytes: int = 512 << 20) -> DataFrame:
    """Deal documents out to shards of nearly equal bytes: ``doc_id, size, text_crc32, shard,
    slot``.

    Without a number of ``shards`` there are as many as ``target_bytes`` asks for. ``slot``
    numbers the rows of a shard from 0 without a gap. ``lang`` and ``source`` are used if the
    documents have them. Equal texts share a shard unless a cut goes through their group, which
    happens to one group for each cut at most. Null texts count as empty, repeated rows each have a slot.
    """
    rows, _ = _measured(documents)
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).first()
    shards = shards or max(1, -(-(total["size"] or 0) // target_bytes))
    rows, _ = plan_shards(rows, shards)
    buckets = total["n"] // (ROWS_PER_TASK * shards) + 8
    placed = rows.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                         F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).alias("bucket"))
    bucket = ["shard", "bucket"]
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")) \
        .select(*bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy(*bucket).orderBy("doc_id", "text_crc32"))
    return placed.withColumn("number", number).join(offsets, bucket) \
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("offset") + F.col("number") - 1).cast("long").alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write the documents, with all their columns, to one folder for each shard."""
    rows, mixed = _measured(documents)
    _, levels = plan_shards(rows, shards)
    packed = documents.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                              *_places(documents))
    whole = _with_positions(packed, mixed).withColumn("shards", F.lit(shards).cast("long"))
    reduce(_descend, levels, whole) \
        .select("row.*", F.col("shard").cast("int").alias("shard")) \
        .write.partitionBy("shard").parquet(path)


def document_shards(spark, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(table_path(root, "documents")), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
