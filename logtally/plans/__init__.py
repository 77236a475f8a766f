"""Whole jobs over a data folder.

Each public function takes ``(spark, data_dir)`` and returns the report as a
DataFrame; ``data_dir`` holds one Parquet file (or folder) per table, named
``<table>.parquet``. Jobs that also write outputs take the output locations
as arguments.
"""
