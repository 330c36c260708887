"""Joining rows to one row per key when a single key may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt to.
PARTS = 64


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], spread: list[str],
                how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, which has at most one row per ``keys``.

    The rows of a key are dealt to up to :data:`PARTS` parts by a hash of the ``spread``
    columns, and only the parts that occur get a copy of the key's group row. So the
    rows of the most frequent key are spread over many tasks, as are rows with a NULL key.
    ``how`` is ``inner`` or ``left``.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(PARTS)))
    copies = dealt.select(*keys, "_part").dropna().distinct().join(groups, keys)
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
