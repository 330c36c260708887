"""Allowing and blocking web addresses by a list of hosts and paths.

An address is cut into canonical keys: its host and each parent domain, each joined with the
beginnings of its path. A blocked Bloom filter of the listed keys drops nearly all keys that
aren't listed: a key sets and tests its bits in one 64-bit block, found by a hash. The few
that pass are joined with the list itself, which removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.tables import table_path

#: Bits that a key sets in its block.
KEY_BITS = 4
#: Bits of the filter for each listed key, up to ``MAX_BLOCKS`` blocks of 64 bits. A longer
#: list lets more false positives through to the join.
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 17

#: verdict, then host and path in one.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/")]


def _after_scheme(url: str) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")


def host_of(url: str = "url") -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
                      F.lit(""))


def path_of(url: str = "url") -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _mask(key: Column) -> Column:
    """The bits of a key in its block."""
    second = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(KEY_BITS):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter's blocks as an array, from the column ``key``."""
    filled = keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("id")) \
        .agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(blocks).join(filled, "id", "left") \
        .select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"].alias("blocks"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for each row of ``page_id, url``.

    ``rules`` has ``verdict`` (``allow`` or ``block``) and ``rule``, a host and a path in one.
    A rule fits its host and all subdomains, if the path starts with the rule's. The longest
    rule wins; of equal ones that block and allow, the one that blocks. What no rule fits is
    allowed. An address that is null or has no ``://`` has an empty host and path. Repeated
    rows are all returned. An empty list allows everything.
    """
    listed = rules.filter("rule IS NOT NULL").groupBy(F.col("rule").alias("key")) \
        .agg(F.max("verdict").alias("verdict"))
    size = listed.count()
    blocks = min(max(size * BITS_PER_KEY // 64, 64), MAX_BLOCKS)
    ends = rules.select(F.length(F.regexp_extract("rule", "/.*", 0)).alias("n")) \
        .agg(F.collect_set("n").alias("n"))
    # A domain with more labels than any rule's can't be listed.
    depth = rules.agg(F.max(F.size(F.split(F.regexp_extract("rule", "^[^/]*", 0), r"\.")))).scalar()
    addressed = pages.select("page_id", "url", host_of().alias("host"), path_of().alias("path")) \
        .withColumns({"ends": ends.scalar(), "depth": F.coalesce(depth, F.lit(1))})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.greatest(F.size(labels) - F.col("depth") + 1, F.lit(1)), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.col("depth")), "."))
    fitting = F.filter("ends", lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(
        fitting, lambda n: F.concat(d, F.substring("path", F.lit(1), n)))))
    # The first entry stands for the page itself, so that it stays if no key passes. It has
    # the whole address as its key, which no listed key equals.
    entries = addressed.select("page_id", "url", F.posexplode(F.concat(
        F.array(F.concat(F.lit("://"), F.coalesce("url", F.lit("")))), keys)).alias("at", "key"))
    key = F.col("key")
    block = F.get(bloom_filter(listed, blocks).scalar(),
                  F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    possible = entries.filter((F.col("at") == 0) | (block.bitwiseAND(_mask(key)) == _mask(key)))
    found = possible.join(listed, "key", "left")
    best = F.max(F.when(F.col("verdict").isNotNull(),
                        F.struct(F.length("key").alias("n"), "verdict", "key")))
    judged = found.groupBy("page_id", "url").agg(
        best.alias("best"), F.count_if(F.col("at") == 0).alias("copies"))
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))) \
        .select("page_id", "url", host_of().alias("host"), path_of().alias("path"),
                F.col("best.key").alias("rule"),
                F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of :data:`RULES` on the address of every page."""
    values = ", ".join(f"('{verdict}', '{rule}')" for verdict, rule in RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(verdict, rule)")
    return judge_urls(spark.read.parquet(table_path(root, "pages")), rules).drop("url")
