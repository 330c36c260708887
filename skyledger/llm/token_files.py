"""Token ids of a corpus in binary files with keyed access.

Documents are dealt out by ranges of ``doc_id``. Each range becomes two files:

* ``shard-00000.bin``: the ids of its documents in ascending order of ``doc_id``, each id two
  bytes (four for a vocabulary beyond 65,536), lowest byte first. It can be memory-mapped.
* ``shard-00000.idx``: NumPy arrays with a minimal perfect hash index from document ids to
  rows, and where each row's token ids begin.

A file is written under a name of its own and then renamed, so that a task which is run again
after a lost executor leaves the same files.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.key_index import KeyIndex
from skyledger.llm.storage import stored
from skyledger.llm.tokens import TokenTable, per_text
from skyledger.llm.words import NOT_SPACE, ragged, split_words, text_slices
from skyledger.tables import table_path
from skyledger.workspace import fresh_dir, qualified

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

#: White space beyond the common ASCII characters, where a text can't be cut safely.
OTHER_SPACE = re.compile(
    r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: White space with what follows it up to the next. Such stretches have tokens of their own.
STRETCH = re.compile(r"[\t-\r ]+[^\t-\r ]+")


class ByteEncoder:
    """A byte-level tokenizer that runs once on each distinct stretch of text."""

    def __init__(self, description: str):
        self.description = description
        self._start()

    def _start(self) -> None:
        self._tokenizer = Tokenizer.from_str(self.description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        size = self._tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        #: Every letter of a token's name stands for a byte.
        self._bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)])
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._odd = re.compile("|".join([OTHER_SPACE.pattern, *map(re.escape, self._special)]))
        self.table = TokenTable(self._encode_stretches, limit=2_000_000)

    def __getstate__(self) -> str:
        return self.description

    def __setstate__(self, description: str) -> None:
        self.description = description
        self._start()

    def _whole(self, text: str) -> bool:
        if any(s in text for s in self._special):
            return True
        return any(c in text for c in "\x1c\x1d\x1e\x1f") if text.isascii() \
            else OTHER_SPACE.search(text) is not None

    def _encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain, odd = STRETCH.fullmatch, self._odd.search
        fits = np.fromiter((plain(t) is not None and odd(t) is None for t in stretches), bool,
                           len(stretches))
        joined, alone = np.flatnonzero(fits), np.flatnonzero(~fits)
        counts = np.zeros(len(stretches), dtype=np.int64)
        first = np.zeros(len(stretches), dtype=np.int64)
        parts, size = [], 0
        # Stretches that begin with white space have the same tokens in a row as alone.
        for at in range(0, len(joined), 2000):
            part = joined[at:at + 2000]
            texts = [stretches[i] for i in part.tolist()]
            ids = np.array(self._encode(["".join(texts)])[0], dtype=np.int64)
            ends = np.searchsorted(np.cumsum(self._bytes[ids]),
                                   np.cumsum([len(t.encode()) for t in texts])) + 1
            counts[part] = np.diff(ends, prepend=0)
            first[part] = size + ends - counts[part]
            parts.append(ids)
            size += len(ids)
        for i, ids in zip(alone.tolist(), self._encode([stretches[i] for i in alone.tolist()])):
            counts[i], first[i] = len(ids), size
            parts.append(np.array(ids, dtype=np.int64))
            size += len(ids)
        return counts, np.concatenate(parts)[ragged(first, counts)]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's begin."""
        words = split_words(texts, NOT_SPACE, fold_case=None)
        begins, ends = words.begins[:-1], words.begins[1:] - 1
        # A cut after each word, and one at the end of each text.
        cuts = np.sort(np.concatenate([words.ends, ends]), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        starts = np.concatenate([[0], cuts[:-1]])
        owner = np.searchsorted(begins, cuts, side="right") - 1
        # An empty text ends where it begins, at a cut that holds nothing.
        starts = np.maximum(starts, begins[owner])
        whole = [i for i, t in enumerate(texts) if t and self._whole(t)]
        if whole:
            kept = ~np.isin(owner, whole)
            starts = np.concatenate([starts[kept], begins[whole]])
            cuts = np.concatenate([cuts[kept], ends[whole]])
            owner = np.concatenate([owner[kept], whole])
            order = np.argsort(owner, kind="stable")
            starts, cuts, owner = starts[order], cuts[order], owner[order]
        counts, ids = self.table.look_up(words.data, starts, cuts)
        return ids, per_text(counts, np.searchsorted(owner, np.arange(len(texts) + 1)))


def read_encoder(path: str | None = None) -> ByteEncoder:
    """The encoder of a tokenizer file; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return ByteEncoder(file.read())


def _place(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path in it. A path without a scheme is a local one."""
    return pafs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) \
        else (pafs.LocalFileSystem(), path)


class _NewFile:
    """A file that gets its name once it is complete."""

    def __init__(self, path: str):
        self.system, self.path = _place(path)
        self.own = f"{self.path}.{uuid.uuid4().hex}"
        self.system.create_dir(os.path.dirname(self.path), recursive=True)
        self.stream = self.system.open_output_stream(self.own)

    def finish(self) -> None:
        self.stream.close()
        try:
            self.system.move(self.own, self.path)
        except OSError:  # another attempt of the same task was first
            if self.system.get_file_info(self.path).type != pafs.FileType.File:
                raise
            self.system.delete_file(self.own)


@dataclass
class TokenShard:
    """The documents of one pair of files."""

    ids: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    index: KeyIndex
    rows: np.ndarray

    @classmethod
    def open(cls, folder: str, shard: int) -> "TokenShard":
        system, path = _place(f"{folder}/shard-{shard:05d}")
        with system.open_input_stream(path + ".idx", compression=None) as file:
            x = np.load(io.BytesIO(file.read()))
        with system.open_input_stream(path + ".bin", compression=None) as file:
            ids = np.frombuffer(file.read(), dtype=f"<u{int(x['width'])}")
        return cls(ids, x["first"], x["keys"],
                   KeyIndex(x["sizes"], x["bits"], x["before"], x["prints"]), x["rows"])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each document id, the first if it is repeated; -1 if it isn't here."""
        number = self.index.look_up(keys)
        return np.where(number >= 0, self.rows[number], -1) if len(self.rows) else number

    def tokens(self, doc_id: int) -> np.ndarray | None:
        row = int(self.find(np.array([doc_id]))[0])
        return None if row < 0 else self.ids[self.first[row]:self.first[row + 1]]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None,
                      end_id: int = END_ID, shards: int | None = None) -> DataFrame:
    """Encode whole texts and write them to ``folder``: ``shard, n_docs, n_ids`` per shard.

    ``end_id`` follows each document. Null and empty texts have nothing else. Rows without a
    ``doc_id`` are left out; repeated ids have a row each, and keyed access finds the first.
    ``shards`` is the number of ranges, by default that of shuffle partitions.
    """
    spark = documents.sparkSession
    folder = qualified(spark, folder)
    sent = spark.sparkContext.broadcast(read_encoder(tokenizer))
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = sent.value, TaskContext.get().partitionId()
        payload, keys, counts = None, [], []
        for batch in text_slices(batches):
            payload = payload or _NewFile(f"{folder}/shard-{number:05d}.bin")
            ids, first = encoder.encode(batch["text"].to_pylist())
            payload.stream.write(np.insert(ids, first[1:], end_id).astype(encoder.kind).tobytes())
            keys.append(batch["doc_id"].to_numpy())
            counts.append(np.diff(first) + 1)
        if payload is None:
            return
        payload.finish()
        every, first = np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        distinct, rows = np.unique(every, return_index=True)
        index = KeyIndex.build(distinct)
        placed = np.empty_like(rows)
        placed[index.look_up(distinct)] = rows
        arrays = io.BytesIO()
        np.savez(arrays, first=first, keys=every, rows=placed, width=encoder.kind.itemsize,
                 sizes=index.sizes, bits=index.bits, before=index.before, prints=index.prints)
        file = _NewFile(f"{folder}/shard-{number:05d}.idx")
        file.stream.write(arrays.getvalue())
        file.finish()
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([number], pa.int32()), "n_docs": [len(every)],
             "n_ids": [int(first[-1])]})

    ordered = documents.filter("doc_id IS NOT NULL") \
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "shard int, n_docs long, n_ids long"), "token-shards")


def read_token_files(folder: str, shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before. The checksum is that of the ids as
    unsigned 32-bit numbers, lowest byte first. Each document is found by its key.
    """
    folder = qualified(shards.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, base in zip(batch["shard"].to_pylist(), batch["base"].to_pylist()):
                shard = TokenShard.open(folder, number)
                row = shard.find(shard.keys)
                # Further rows of a repeated key follow its first one.
                row += np.arange(len(row)) - np.searchsorted(shard.keys, shard.keys)
                start, end = shard.first[row], shard.first[row + 1]
                sums = [zlib.crc32(shard.ids[a:b].astype("<u4")) for a, b in zip(start, end)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys), pa.array(base + start), pa.array(end - start),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark, root: str) -> DataFrame:
    """Write the token ids of all documents to files and list them as read back."""
    folder = fresh_dir(spark, "token-files")
    shards = write_token_files(spark.read.parquet(table_path(root, "documents")), folder)
    return read_token_files(folder, shards)
