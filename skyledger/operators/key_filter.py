"""A small filter that tells which rows can't have a wanted key, applied where rows are read.

A join by key would shuffle whole rows, with the file bytes in them, unless one side is small.
A Bloom filter of the wanted keys has a fixed size however many there are, so every task gets a
copy and drops most other rows before anything is done with their bytes. Some unwanted rows
pass, so an exact join by key follows once the rows are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words in a filter: 4 MB.
WORDS = 1 << 19


def _place(key: Column) -> tuple[Column, Column]:
    """The word of a key, and its three bits in it."""
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bit = F.shiftright(key, shift).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(F.shiftright(key, 18), F.lit(WORDS)).cast("int"), bits


def key_filter(keys: DataFrame) -> DataFrame:
    """One row with the filter of all rows of ``keys``, as an array of words.

    Every task sends at most one number for each word, so the result is put together from
    few rows however many keys there are.
    """
    word, bits = _place(F.xxhash64(*keys.columns))
    held = keys.select(word.alias("word"), bits.alias("bits")).groupBy("word") \
        .agg(F.bit_or("bits").alias("bits"))
    every = keys.sparkSession.range(WORDS).select(F.col("id").cast("int").alias("word"))
    full = every.join(held, "word", "left").select(
        F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")).alias("w"))
    return full.agg(F.transform(F.sort_array(F.collect_list("w")), lambda w: w["bits"]).alias("_filter"))


def possibly_in(rows: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """The rows whose ``columns`` may be equal to a row of ``keys``, without a shuffle."""
    word, bits = _place(F.xxhash64(*columns))
    hit = F.get("_filter", word).bitwiseAND(bits) == bits
    return rows.join(F.broadcast(key_filter(keys)), hit, "left_semi")
