"""Ingesting a drop folder into the catalog.

Steps:

1. list the considered image files (``*.fit*``) and set bad-named files aside
   as ``delete`` manifest rows (never read, never deleted here);
2. read each remaining file once: hash and header in the same pass. What was
   parsed is written without the bytes, and all further steps start from there;
3. reject unreadable files and frames the library layout cannot place;
4. drop content that the catalog already holds (copies inside the batch all
   pass);
5. number the accepted files consecutively after the highest catalog id, in
   (folder, file) order, without a single-partition sort;
6. plan each file's library location.

:func:`run_ingest` then stages the batch (fixing the ids), appends it to the
catalog as a partition of its own, and returns the move manifest, rejects and
counts.  Running it again after the append accepts nothing, because every
accepted hash is then cataloged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.functions.scalars import library_name
from skyledger.operators.dedup import cataloged_hashes, first_by_hash
from skyledger.operators.hot_keys import join_groups
from skyledger.operators.ids import assign_ids, next_id_value
from skyledger.operators.layout import DEFAULT_LIBRARY_ROOT, plan_locations
from skyledger.schemas import STAGE_COLUMNS
from skyledger.sources.files import is_bad_name, is_image_name, scan_files
from skyledger.sources.frames import frames_from_headers
from skyledger.sources.headers import parse_files
from skyledger.sources.store import CatalogStore
from skyledger.workspace import stored

STATUS_BAD = "bad"
STATUS_REJECTED = "rejected"
STATUS_DUPLICATE = "duplicate"
STATUS_NEW = "new"


@dataclass
class IngestPlan:
    """Everything an ingest decides, before anything is written."""

    classified: DataFrame  # one row per candidate file with ``status`` and ``reason``
    accepted: DataFrame  # staged rows (stage schema) with ids and planned locations

    def rejects(self) -> DataFrame:
        return self.classified.filter(F.col("status") == STATUS_REJECTED).select(
            "folder", "file", "reason")

    def bad_files(self) -> DataFrame:
        return self.classified.filter(F.col("status") == STATUS_BAD).select("folder", "file")

    def stats(self) -> DataFrame:
        return ingest_stats_from(self.classified)


def classify_candidates(files: DataFrame, catalog: DataFrame, cameras: DataFrame,
                        telescopes: DataFrame, root: str = DEFAULT_LIBRARY_ROOT,
                        include_duplicates: bool = False, keep: list[str] | None = None
                        ) -> DataFrame:
    """Every candidate file with its frame fields, ``status`` and ``reason``.

    ``status`` is ``bad``, ``rejected``, ``duplicate`` or ``new``; bad-named
    files are never read.

    The parsed files are written first, without their bytes, so each file is read
    once. Spark then knows how many hashes there are and, when they are few, sends
    them to where the catalog's hash column is scanned. The catalog, usually far
    larger than a batch, is then never shuffled.
    """
    keep = keep or []
    candidates = scan_files(files)
    bad = candidates.filter(is_bad_name()).select(
        "folder", "file", *keep, F.lit(STATUS_BAD).alias("status"),
        F.lit(None).cast("string").alias("reason"))
    # One parse feeds every status: unreadable files simply carry a reason and
    # NULL frame fields, so the bytes are read and hashed once.
    parsed = parse_files(candidates.filter(~is_bad_name()), keep=keep)
    frames = frames_from_headers(parsed, cameras, telescopes, keep=[*keep, "reason"])
    placed = stored(plan_locations(frames, root, F.col("file")), "parsed-files")
    batch_hashes = placed.select("md5sum").filter(F.col("md5sum").isNotNull()).distinct()
    known = cataloged_hashes(catalog).join(batch_hashes, "md5sum", "left_semi").distinct() \
        .withColumn("_is_known", F.lit(True))
    checked = join_groups(placed, known, ["md5sum"], ["folder", "file"], "left")
    dup = F.lit(False) if include_duplicates else F.coalesce(F.col("_is_known"), F.lit(False))
    reason = F.coalesce(F.col("reason"), F.col("_reason"))
    status = (F.when(reason.isNotNull(), F.lit(STATUS_REJECTED))
              .when(dup, F.lit(STATUS_DUPLICATE)).otherwise(F.lit(STATUS_NEW)))
    readable = checked.select(
        *[c for c in frames.columns if c != "reason"], status.alias("status"),
        reason.alias("reason"), "_dst_folder")
    return readable.unionByName(bad, allowMissingColumns=True)


def plan_ingest(files: DataFrame, catalog: DataFrame, cameras: DataFrame,
                telescopes: DataFrame, root: str = DEFAULT_LIBRARY_ROOT,
                include_duplicates: bool = False, start_id: int | None = None,
                keep: list[str] | None = None) -> IngestPlan:
    """Classify the drop folder and number and place the accepted files."""
    classified = classify_candidates(files, catalog, cameras, telescopes, root,
                                     include_duplicates, keep=keep)
    start = next_id_value(catalog) if start_id is None else start_id
    return plan_from_classified(classified, start, keep)


def plan_from_classified(classified: DataFrame, start: int,
                         keep: list[str] | None = None) -> IngestPlan:
    """Number the ``new`` files of a classification from ``start`` and place them."""
    keep = keep or []
    new = classified.filter(F.col("status") == STATUS_NEW)
    numbered = assign_ids(new, start, tie_breakers=["md5sum"])
    accepted = numbered.select(
        *[F.col(c) for c in STAGE_COLUMNS if c not in
          ("id", "folder", "file", "orig_folder", "orig_file")],
        "id", *keep,
        F.col("folder").alias("orig_folder"), F.col("file").alias("orig_file"),
        F.col("_dst_folder").alias("folder"),
        library_name(F.col("id"), F.col("file")).alias("file"),
    )
    return IngestPlan(classified=classified, accepted=accepted)


def drop_folder_audit(files: DataFrame, catalog: DataFrame, cameras: DataFrame,
                      telescopes: DataFrame, root: str = DEFAULT_LIBRARY_ROOT,
                      keep: list[str] | None = None) -> DataFrame:
    """What an ingest would do with each file of the drop folder, one row per file.

    ``outcome`` is the status of :func:`classify_candidates`, or ``ignored`` for files that
    are no images by name. Rejected files have a ``reason``: ``empty``, ``gzip``, ``no_end``,
    ``missing_value`` or ``unsafe_path``; duplicates the lowest ``catalog_id`` of their content.
    ``keep`` names further columns of the listing that are carried along.
    """
    keep = keep or []
    judged = classify_candidates(files, catalog, cameras, telescopes, root, keep=keep)
    reason = F.col("reason")
    reason = (F.when(reason.startswith("null_"), "missing_value")
              .when(reason == "unsafe_path_part", "unsafe_path").otherwise(reason))
    is_duplicate = F.col("status") == STATUS_DUPLICATE
    judged = judged.withColumn("_hash", F.when(is_duplicate, F.col("md5sum")))
    firsts = first_by_hash(catalog).withColumnRenamed("md5sum", "_hash")
    named = join_groups(judged, firsts, ["_hash"], ["folder", "file"], "left").select(
        "folder", "file", F.col("status").alias("outcome"), reason.alias("reason"),
        F.col("first_id").alias("catalog_id"), *keep)
    ignored = files.filter(~is_image_name()).select(
        "folder", "file", F.lit("ignored").alias("outcome"), *keep)
    return named.unionByName(ignored, allowMissingColumns=True)


def drop_tree_report(files: DataFrame, catalog: DataFrame, cameras: DataFrame,
                     telescopes: DataFrame, root: str = DEFAULT_LIBRARY_ROOT) -> DataFrame:
    """What an ingest would do with the files in and below each folder of the drop folder.

    One row per folder with a file at any depth: the number of files, their ``bytes`` and how
    many have each outcome of :func:`drop_folder_audit`. A folder is ``emptied`` if all of them
    are new, so that they move to the library, or bad, so that they are to be deleted. Only
    then can it be removed. ``files`` needs a ``length``.
    """
    judged = drop_folder_audit(files, catalog, cameras, telescopes, root, keep=["length"])
    # Files are summed up by folder first, so a deep tree doesn't multiply their number.
    outcomes = [STATUS_NEW, STATUS_BAD, STATUS_DUPLICATE, STATUS_REJECTED, "ignored"]
    own = judged.groupBy("folder").agg(
        F.count("outcome").alias("n_files"), F.sum("length").alias("bytes"),
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in outcomes])
    parts = F.filter(F.split("folder", "/"), lambda p: p != "")
    up = F.transform(parts, lambda _, i: F.concat(
        F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    numbers = own.columns[1:]
    total = own.withColumn("folder", F.explode(up)).groupBy("folder").agg(
        *[F.sum(n).alias(n) for n in numbers])
    return total.withColumn("emptied", F.col("n_new") + F.col("n_bad") == F.col("n_files"))


def ingest_stats_from(classified: DataFrame) -> DataFrame:
    """One row: counts of new, duplicate, bad and rejected candidate files."""
    return classified.agg(*_counts())


def _counts() -> list[Column]:
    names = {"new_files": STATUS_NEW, "duplicates": STATUS_DUPLICATE, "bad_files": STATUS_BAD,
             "rejected": STATUS_REJECTED}
    return [F.count_if(F.col("status") == status).alias(name) for name, status in names.items()]


@dataclass
class IngestResult:
    staged: DataFrame  # the batch as written to staging
    catalog: DataFrame  # the catalog after the append
    moves: DataFrame  # manifest: drop location -> library location
    deletes: DataFrame  # manifest: bad-named files to delete
    rejects: DataFrame
    stats: DataFrame
    appended: bool


def run_ingest(store: CatalogStore, files: DataFrame, cameras: DataFrame,
               telescopes: DataFrame, root: str = DEFAULT_LIBRARY_ROOT,
               include_duplicates: bool = False) -> IngestResult:
    """Ingest a drop folder into ``store``: stage, append, and report.

    The classification is written once, and files are counted as it's written.
    Nothing is staged or appended when no file is new.  The catalog's new partition
    is named for its first id, so a run that is repeated after a failure replaces
    what the first one may have left.
    """
    spark = files.sparkSession
    catalog = store.load_catalog()
    counts = Observation()
    classified = stored(classify_candidates(files, catalog, cameras, telescopes, root,
                                            include_duplicates).observe(counts, *_counts()),
                        "classified-files")
    start = next_id_value(catalog)
    plan = plan_from_classified(classified, start)
    appended = counts.get["new_files"] > 0
    if appended:
        staged = store.write_stage(plan.accepted, f"from-{start}")
        store.append_stage(f"from-{start}")
    else:
        staged = spark.createDataFrame([], store.stage_table.schema)
    stats = spark.createDataFrame([counts.get], "new_files long, duplicates long, bad_files long, "
                                                "rejected long")
    moves = staged.select("id", F.lit("move").alias("action"),
                          F.col("orig_folder").alias("src_folder"),
                          F.col("orig_file").alias("src_file"),
                          F.col("folder").alias("dst_folder"), F.col("file").alias("dst_file"))
    deletes = plan.bad_files().select(
        F.lit(None).cast("bigint").alias("id"), F.lit("delete").alias("action"),
        F.col("folder").alias("src_folder"), F.col("file").alias("src_file"),
        F.lit(None).cast("string").alias("dst_folder"),
        F.lit(None).cast("string").alias("dst_file"))
    return IngestResult(staged=staged, catalog=store.load_catalog(), moves=moves,
                        deletes=deletes, rejects=plan.rejects(), stats=stats,
                        appended=appended)
