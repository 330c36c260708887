"""Target names that don't fit the sky field a frame shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.hot_keys import join_groups


def suggest_target_names(catalog: DataFrame, fields: DataFrame) -> DataFrame:
    """Members of sky fields whose object is missing or not the field's usual name.

    ``fields`` has ``id``, ``field_id`` and ``field_size``. The usual name is the one that
    most members carry, the first by code point if several do. Names are compared as exact
    text; empty and all-space ones are none. Fields without any name give no rows.
    """
    members = fields.join(catalog.select("id", "object"), "id")
    named = members.filter(F.trim("object") != "").groupBy("field_id", "object").agg(
        F.count(F.lit(1)).alias("n"))
    usual = named.groupBy("field_id").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "object")).alias("_usual")).select(
        "field_id", F.col("_usual.object").alias("suggested"), (-F.col("_usual.rank")).alias("n_named"))
    return join_groups(members, usual, ["field_id"], ["id"]).filter(
        ~F.col("object").eqNullSafe(F.col("suggested"))).select(
        "id", "field_id", "object", "suggested", "n_named", "field_size")
