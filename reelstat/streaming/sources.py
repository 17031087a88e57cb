"""Streaming sources over arriving files.

The file stream source watches a folder (or a glob) and takes each new file
once; which files were taken is kept in the query's checkpoint, so a
restarted query resumes without re-reading or skipping files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat import schemas


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``, file or folder.

    The file stream source needs a folder or a glob; a single-file table is
    watched through a one-name glob such as ``ratings.parque[t]``.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def _stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def rating_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed ratings arriving as Parquet files under ``path`` (folder or glob)."""
    return _stream(spark, path, schemas.RATINGS, max_files_per_trigger)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered CSV files arriving as line tables (file_name, line_no, line)."""
    return _stream(spark, path, schemas.LINES, max_files_per_trigger)
