"""Listing image files.

A *files* DataFrame has at least ``folder``, ``file`` and ``content`` (binary);
drop-folder listings also carry ``modified`` and ``length``.  It can come from
a Parquet table of files or straight from a volume with :func:`read_file_tree`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.header import BLOCK, CARD, MAX_BLOCKS
from skyledger.workspace import qualified

# File names the catalog considers: the shell glob "*.fit*", case-sensitive,
# which also skips hidden names starting with '.'.
IMAGE_GLOB = "*.fit*"
BAD_MARK = "BAD_"


def is_image_name(file_col="file") -> Column:
    """True for names matching ``*.fit*``: ``.fit``, ``.fits``, ``.fits.gz``
    match; ``.FIT``, ``.fts`` and hidden names do not."""
    f = F.col(file_col) if isinstance(file_col, str) else file_col
    return f.contains(".fit") & ~f.startswith(".")


def is_bad_name(file_col="file") -> Column:
    """True when the file name contains ``BAD_`` (case-sensitive, '_' literal)."""
    f = F.col(file_col) if isinstance(file_col, str) else file_col
    return f.contains(BAD_MARK)


def scan_files(files: DataFrame) -> DataFrame:
    """Image files of a listing that the catalog would consider.

    A plain name filter: it is pushed into the Parquet scan of a files table and
    never touches ``content``.
    """
    return files.filter(is_image_name())


def split_bad_files(files: DataFrame) -> DataFrame:
    """Every considered file with ``is_bad``; bad files are later planned for
    deletion as manifest rows, never read and never deleted here."""
    return scan_files(files).select("folder", "file", is_bad_name().alias("is_bad"))


def bad_file_deletes(files: DataFrame) -> DataFrame:
    """``delete`` manifest of the considered files marked bad by name, each location once."""
    return scan_files(files).filter(is_bad_name()).select(
        F.col("folder").alias("src_folder"), F.col("file").alias("src_file"),
        F.lit("delete").alias("action")).distinct()


BAD_FILE_DELETES_SQL = """
SELECT DISTINCT folder AS src_folder, file AS src_file, 'delete' AS action FROM drop_files
WHERE contains(file, '.fit') AND NOT starts_with(file, '.') AND contains(file, 'BAD_')
"""


def read_file_tree(spark: SparkSession, root: str, glob: str = IMAGE_GLOB) -> DataFrame:
    """Read every file under ``root`` whose name matches ``glob`` as a files DataFrame.

    Uses Spark's ``binaryFile`` source, which reads files in parallel on the
    executors.  Note that it skips names starting with ``_`` or ``.`` and empty
    files, so it suits drop folders rather than library trees.
    """
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob)
           .load(root))
    path = F.regexp_replace(F.col("path"), r"^file:", "")
    return raw.select(
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file"),
        F.col("modificationTime").alias("modified"),
        F.col("length"),
        F.col("content"),
    )


# Files read per output batch when loading file bytes on the executors.
FILES_PER_BATCH = 4
# Bytes read at a time while looking for the end of a header.
HEAD_STEP = 4 * BLOCK

LISTING = "folder string, file string, modified timestamp, length bigint"


def _walk_tree(root: str, base: str, mount: str) -> Callable:
    """Executor side: list every file under each path of the batch, hidden names included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for path, recursive in zip(*(c.to_pylist() for c in batch.columns)):
                infos = filesystem.get_file_info(
                    pafs.FileSelector(path, recursive=True) if recursive else [path])
                files = [i for i in infos if i.type == pafs.FileType.File]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([mount + i.path[len(base):].rsplit("/", 1)[0] for i in files], pa.string()),
                     pa.array([i.base_name for i in files], pa.string()),
                     pa.array([i.mtime for i in files], pa.timestamp("us", tz="UTC")),
                     pa.array([i.size for i in files], pa.int64())],
                    names=["folder", "file", "modified", "length"])
    return run


def _placed(root: str, mount: str | None) -> tuple[pafs.FileSystem, str, str]:
    """The file system, the path of ``root`` in it, and what folders begin with instead."""
    filesystem, base = pafs.FileSystem.from_uri(root)
    base = base.rstrip("/")
    return filesystem, base, base if mount is None else mount.rstrip("/")


def list_file_tree(spark: SparkSession, root: str, mount: str | None = None) -> DataFrame:
    """Every file under ``root`` as ``folder, file, modified, length``, hidden
    names (``_none_``, ``_CALIBRATION_``, ``.x``) and empty files included.

    ``folder`` is the path within the file system, beginning with ``mount`` instead of
    ``root`` if that is given, for example where the catalog knows the library. The Spark
    driver lists only the first level under ``root``; each subfolder is then walked by its
    own task on the executors.
    """
    uri = qualified(spark, root)
    filesystem, base, mount = _placed(uri, mount)
    top = filesystem.get_file_info(pafs.FileSelector(base, recursive=False))
    roots = [(i.path, i.type == pafs.FileType.Directory) for i in top
             if i.type in (pafs.FileType.Directory, pafs.FileType.File)]
    if not roots:
        return spark.createDataFrame([], LISTING)
    seeds = spark.createDataFrame(roots, "path string, recursive boolean")
    seeds = seeds.repartition(min(len(roots), spark.sparkContext.defaultParallelism * 4))
    return seeds.mapInArrow(_walk_tree(uri, base, mount), LISTING)


def read_head(file: pa.NativeFile) -> bytes:
    """The blocks of an image file up to the one with the END card, read in small steps.

    Of a file without that card, as much as a header may have.
    """
    head = b""
    while len(head) < MAX_BLOCKS * BLOCK:
        more = file.read(min(HEAD_STEP, MAX_BLOCKS * BLOCK - len(head)))
        for at in range(len(head), len(head) + len(more), CARD):
            if more[at - len(head):][:8].strip(b" ") == b"END":
                return (head + more)[:(at // BLOCK + 1) * BLOCK]
        head += more
        if len(more) < HEAD_STEP:
            break
    return head


def read_listed_files(listing: DataFrame, root: str, only_heads: bool = False,
                      mount: str | None = None) -> DataFrame:
    """Add ``content`` to a listing of the tree at ``root`` by reading each file on the executors.

    With ``only_heads`` that is the header, at most 288,000 bytes, and nothing else is read.
    """
    spark = listing.sparkSession
    uri = qualified(spark, root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base, begin = _placed(uri, mount)
        step = 256 if only_heads else FILES_PER_BATCH
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part, contents = batch.slice(start, step), []
                for folder, name in zip(part["folder"].to_pylist(), part["file"].to_pylist()):
                    with filesystem.open_input_file(f"{base}{folder[len(begin):]}/{name}") as file:
                        contents.append(read_head(file) if only_heads else file.read())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())],
                                                 names=[*part.schema.names, "content"])

    # One folder may hold most files: they are dealt to all tasks by name.
    dealt = listing.select("folder", "file", "modified", "length") \
        .repartition(spark.sparkContext.defaultParallelism * 4, "folder", "file")
    return dealt.mapInArrow(run, LISTING + ", content binary")


def read_image_tree(spark: SparkSession, root: str, only_heads: bool = False,
                    mount: str | None = None) -> DataFrame:
    """All image files (``*.fit*``, not hidden) under ``root`` with their bytes,
    including files in folders whose names start with ``_``, such as the
    library's ``_none_`` and ``_CALIBRATION_`` folders.

    With ``only_heads`` just the headers are read, which is enough for all that doesn't hash
    a file or look at its pixels.
    """
    listing = list_file_tree(spark, root, mount).filter(is_image_name())
    return read_listed_files(listing, root, only_heads, mount)
