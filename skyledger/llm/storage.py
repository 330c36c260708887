"""Intermediate tables in the cluster's shared folder, and names for added columns."""

from pyspark.sql import DataFrame

from skyledger.workspace import stored

__all__ = ["free_name", "stored"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if the table has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
