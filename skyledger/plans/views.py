"""The catalog's standing reports as SQL temporary views.

After :func:`register_views`, the reports can be queried with ``spark.sql``
like ordinary tables (``SELECT * FROM target_summary WHERE object = 'M 31'``).
Each view is the report's DataFrame plan, so filters written in SQL are still
pushed down to the archive's Parquet files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.plans import jobs

VIEWS = {
    "target_summary": jobs.target_summary,
    "calibration_summary": jobs.calibration_summary,
    "image_scales": jobs.image_scales,
    "file_location_updates": jobs.file_location_updates,
}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the archive's tables and standing reports as temporary views."""
    from skyledger.schemas import TABLE_SCHEMAS
    from skyledger.tables import read_table

    names = []
    for table in TABLE_SCHEMAS:
        read_table(spark, root, table).createOrReplaceTempView(table)
        names.append(table)
    for name, job in VIEWS.items():
        job(spark, root).createOrReplaceTempView(name)
        names.append(name)
    return names
