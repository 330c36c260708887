"""skyledger: a Spark catalog engine for large archives of FITS astronomical images.

The library turns image headers into typed frame rows, identifies cameras and
telescopes, ingests new frames incrementally with content-hash deduplication,
plans library layouts and backup restores as reviewable manifests, attaches
plate solutions and reports exposure, calibration coverage and field of view.
Every operator is a function from DataFrames to DataFrames; none moves or
deletes an image.
"""

__version__ = "0.1.0"
