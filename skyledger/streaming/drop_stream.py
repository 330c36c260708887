"""Continuous jobs over files arriving in a drop folder.

The stream source is a folder into which listings of arrived files land as
Parquet files (``folder, file, modified, length, content``), in arrival
order.  Spark's file source picks up each new listing file once and records
its progress in the checkpoint folder, so a stopped job resumes where it left
off.

Two kinds of job:

* **Running aggregates** (:func:`target_exposure_stream`,
  :func:`late_arrivals_stream`) use Structured Streaming's own state store:
  deduplication by content hash keeps every hash without expiry (a copy may
  arrive years later), and no watermark is set, so late files are counted,
  never dropped.
* **Per-batch pipelines** (:func:`ingest_drop_stream`,
  :func:`duplicate_arrivals_stream`) run in ``foreachBatch``.  Their lasting
  state is a table (the catalog, or the first arrival of every hash).  What a
  micro-batch writes is a partition of its own in each table, and it sees the
  state without its own partition.  So a micro-batch that is replayed after a
  failure finds the same state and replaces what it wrote before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.header import header_value
from skyledger.functions.scalars import library_name, ntz_epoch_micros, parse_obs_date
from skyledger.operators.dedup import cataloged_hashes
from skyledger.operators.ids import next_id_value, with_consecutive_index
from skyledger.operators.layout import DEFAULT_LIBRARY_ROOT
from skyledger.plans.ingest import STATUS_BAD, STATUS_NEW, STATUS_REJECTED, classify_candidates
from skyledger.schemas import FILES_SCHEMA, STAGE_COLUMNS
from skyledger.sources.files import is_bad_name, scan_files
from skyledger.sources.frames import extract_frames
from skyledger.sources.headers import parse_files
from skyledger.operators.hot_keys import join_groups
from skyledger.sources.store import BatchTable, CatalogStore
from skyledger.workspace import stored

ARRIVAL_ORDER = ["modified", "folder", "file"]
MICROS_PER_DAY = 86_400_000_000
LATE_AFTER_DAYS = 7


def drop_file_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the file listings landing in ``folder``."""
    reader = spark.readStream.schema(FILES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---- running aggregates ----------------------------------------------------

TARGET_EXPOSURE_SCHEMA = T.StructType([
    T.StructField("object", T.StringType()), T.StructField("filter", T.StringType()),
    T.StructField("n_frames", T.LongType()), T.StructField("total_exposure", T.DoubleType())])

LATE_ARRIVALS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("n_files", T.LongType()),
    T.StructField("n_late", T.LongType())])


def target_exposure_totals(frames: DataFrame) -> DataFrame:
    """Frames and exposure per (object, filter), each content hash counted once."""
    unique = frames.dropDuplicates(["md5sum"])
    return unique.groupBy("object", "filter").agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("exposure").alias("total_exposure"))


def late_arrival_counts(files: DataFrame) -> DataFrame:
    """Per UTC arrival day: readable image files with a date, and how many of
    them arrived more than a week after they were observed."""
    heads = parse_files(scan_files(files).filter(~is_bad_name()), keep=["modified"]).filter(F.col("reason").isNull())
    dated = heads.select("modified", parse_obs_date(header_value("header", "DATE-OBS"))
                         .alias("obs_date")).filter(F.col("obs_date").isNotNull())
    arrived = F.unix_micros(F.col("modified"))
    late = arrived - ntz_epoch_micros("obs_date") > LATE_AFTER_DAYS * MICROS_PER_DAY
    day = F.date_from_unix_date(F.floor(arrived / MICROS_PER_DAY).cast("int"))
    return dated.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if(late).alias("n_late"))


def _replace_totals(table: BatchTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, "totals")
    return write


def target_exposure_stream(stream: DataFrame, cameras: DataFrame, telescopes: DataFrame,
                           state_root: str) -> DataFrame:
    """Run the running exposure totals over everything available; return them.

    ``state_root`` holds the streaming checkpoint and the result table; a
    later call with the same root continues from the recorded progress.
    """
    spark = stream.sparkSession
    frames = extract_frames(stream, cameras, telescopes).frames
    table = BatchTable(spark, f"{state_root}/target_exposure", TARGET_EXPOSURE_SCHEMA)
    writer = target_exposure_totals(frames).writeStream.outputMode("complete") \
        .foreachBatch(_replace_totals(table))
    _run(writer, f"{state_root}/checkpoint")
    return table.read()


def late_arrivals_stream(stream: DataFrame, state_root: str) -> DataFrame:
    """Run the per-day late-arrival counts over everything available; return them."""
    spark = stream.sparkSession
    table = BatchTable(spark, f"{state_root}/late_arrivals", LATE_ARRIVALS_SCHEMA)
    writer = late_arrival_counts(stream).writeStream.outputMode("complete") \
        .foreachBatch(_replace_totals(table))
    _run(writer, f"{state_root}/checkpoint")
    return table.read()


# ---- per-batch pipelines ---------------------------------------------------

DUPLICATE_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("md5sum", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("first_folder", T.StringType()), T.StructField("first_file", T.StringType())])

FIRST_ARRIVAL_SCHEMA = T.StructType([
    T.StructField("md5sum", T.StringType()), T.StructField("folder", T.StringType()),
    T.StructField("file", T.StringType()), T.StructField("modified", T.TimestampType())])


def _arrival_key() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def classify_arrivals(batch: DataFrame, catalog_hashes: DataFrame, seen: DataFrame
                      ) -> tuple[DataFrame, DataFrame]:
    """Duplicates in one micro-batch and the batch's new first arrivals.

    ``batch`` has ``folder, file, modified, md5sum``; ``seen`` holds the first
    arrival of every earlier uncataloged hash.  Returns ``(duplicates,
    first_arrivals)``.
    """
    batch_hashes = batch.select("md5sum").distinct()
    known = catalog_hashes.join(batch_hashes, "md5sum", "left_semi").distinct() \
        .select("md5sum", F.lit(True).alias("_in_catalog"))
    firsts_before = seen.select("md5sum", F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
                                .alias("_seen_first"))
    firsts_now = batch.groupBy("md5sum").agg(F.min(_arrival_key()).alias("_batch_first"))
    # One row per hash, so that the files of a frequent one are spread over tasks.
    hashes = firsts_now.join(known, "md5sum", "left").join(firsts_before, "md5sum", "left")
    tagged = join_groups(batch, hashes, ["md5sum"], ["folder", "file"])
    first = F.coalesce(F.col("_seen_first"), F.col("_batch_first"))
    is_first = _arrival_key() == first
    source = F.when(F.col("_in_catalog"), F.lit("catalog")).when(~is_first, F.lit("drop"))
    dups = tagged.select(
        "folder", "file", "md5sum", source.alias("source"),
        F.when(~F.coalesce(F.col("_in_catalog"), F.lit(False)), first.folder).alias("first_folder"),
        F.when(~F.coalesce(F.col("_in_catalog"), F.lit(False)), first.file).alias("first_file"),
    ).filter(F.col("source").isNotNull())
    new_firsts = tagged.filter(F.col("_in_catalog").isNull() & F.col("_seen_first").isNull()
                               & is_first).select("md5sum", "folder", "file", "modified")
    return dups, new_firsts


def readable_arrivals(files: DataFrame) -> DataFrame:
    """``folder, file, modified, md5sum`` of the readable image files of a listing."""
    parsed = parse_files(scan_files(files).filter(~is_bad_name()), keep=["modified"])
    return parsed.filter(F.col("reason").isNull()).select("folder", "file", "modified", "md5sum")


def duplicate_arrivals_stream(stream: DataFrame, catalog: DataFrame, state_root: str
                              ) -> DataFrame:
    """Alert on every arriving file whose content was cataloged or arrived before.

    The first arrival of each uncataloged hash is kept in a table under
    ``state_root`` without expiry.  Returns all alerts so far.
    """
    spark = stream.sparkSession
    alerts = BatchTable(spark, f"{state_root}/duplicate_alerts", DUPLICATE_SCHEMA)
    seen = BatchTable(spark, f"{state_root}/first_arrivals", FIRST_ARRIVAL_SCHEMA)
    hashes = cataloged_hashes(catalog)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:09d}"
        arrivals = stored(readable_arrivals(batch), "arrivals")
        dups, firsts = classify_arrivals(arrivals, hashes, seen.read(without=key))
        alerts.write(dups, key)
        seen.write(firsts, key)

    _run(stream.writeStream.foreachBatch(each_batch), f"{state_root}/checkpoint")
    return alerts.read()


ARRIVAL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("orig_folder", T.StringType()),
    T.StructField("orig_file", T.StringType()), T.StructField("md5sum", T.StringType()),
    T.StructField("modified", T.TimestampType()), T.StructField("folder", T.StringType()),
    T.StructField("file", T.StringType())])

STREAM_REJECT_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())])


@dataclass
class StreamIngest:
    accepted: DataFrame  # one row per accepted file, over all micro-batches
    rejects: DataFrame  # rejected and bad-named files with a reason
    catalog: DataFrame  # the catalog after the appends


def ingest_drop_stream(stream: DataFrame, store: CatalogStore, cameras: DataFrame,
                       telescopes: DataFrame, state_root: str,
                       root: str = DEFAULT_LIBRARY_ROOT) -> StreamIngest:
    """Ingest arriving files continuously into ``store``'s catalog.

    Each micro-batch is classified like a batch ingest; among its new files
    only the first arrival of each hash is accepted (later copies, in this or
    any later batch, are duplicates because the catalog then holds the hash).
    Ids continue from the catalog's highest id in arrival order.
    """
    spark = stream.sparkSession
    accepted = BatchTable(spark, f"{state_root}/accepted", ARRIVAL_SCHEMA)
    rejects = BatchTable(spark, f"{state_root}/rejects", STREAM_REJECT_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        key = f"stream-{batch_id:09d}"
        catalog = store.load_catalog(without=key)
        classified = stored(classify_candidates(batch, catalog, cameras, telescopes, root,
                                                keep=["modified"]), "classified-files")
        new = classified.filter(F.col("status") == STATUS_NEW)
        first_new = new.groupBy("md5sum").agg(
            F.min_by(F.struct(*new.columns), _arrival_key()).alias("_first")).select("_first.*")
        order = [F.col(c).asc_nulls_first() for c in ARRIVAL_ORDER] + [F.col("md5sum")]
        numbered = with_consecutive_index(stored(first_new, "first-arrivals"), order,
                                          start=next_id_value(catalog), name="id")
        staged = numbered.select(
            *[F.col(c) for c in STAGE_COLUMNS if c not in
              ("id", "folder", "file", "orig_folder", "orig_file")],
            "id", "modified",
            F.col("folder").alias("orig_folder"), F.col("file").alias("orig_file"),
            F.col("_dst_folder").alias("folder"),
            library_name(F.col("id"), F.col("file")).alias("file"),
        ).checkpoint()
        rejects.write(classified.filter(F.col("status").isin(STATUS_REJECTED, STATUS_BAD))
                       .select("folder", "file", "status",
                               F.coalesce("reason", F.lit("bad_name")).alias("reason")), key)
        accepted.write(staged.select(*[f.name for f in ARRIVAL_SCHEMA.fields]), key)
        store.write_stage(staged, key)
        store.append_stage(key)

    _run(stream.writeStream.foreachBatch(each_batch), f"{state_root}/checkpoint")
    return StreamIngest(accepted=accepted.read(), rejects=rejects.read(),
                        catalog=store.load_catalog())
