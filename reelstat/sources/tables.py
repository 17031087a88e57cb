"""Typed table access by name.

A data directory holds one entry per table, ``<name>.parquet`` or
``<name>.csv`` (a file or a folder of part files).  Both are read with the
fixed schema of ``reelstat.schemas``: Parquet columns are pruned and filters
pushed into the scan; CSV is parsed as RFC 4180 text with doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas
from reelstat.sources import csv_io


# Tables whose quoted text fields may span lines in CSV form.
MULTILINE_TABLES = {"movies"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in ``data_dir``: ``<data_dir>/<name>.<fmt>``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` in ``fmt`` ('parquet' or 'csv')."""
    schema = schemas.TABLES[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # Only catalogue text may hold line breaks inside quotes; other
        # tables are read line by line, so large files split across tasks.
        return csv_io.read_csv(spark, path, schema, quoted=True, multiline=name in MULTILINE_TABLES)
    raise ValueError(f"unknown table format {fmt!r}; use 'parquet' or 'csv'")


def load_tables(spark: SparkSession, data_dir: str, *names: str, fmt: str = "parquet") -> list[DataFrame]:
    """Several typed tables from one directory, in the order named."""
    return [read_table(spark, data_dir, n, fmt) for n in names]


def conform(df: DataFrame, schema, strict: bool = False) -> DataFrame:
    """Give a positionally named table (``col1..`` or ``_c0..``, any types)
    the names and types of ``schema``, field by field in order.

    Text is cast with ``try_cast`` after trimming white space, so unreadable
    values become null and the row stays; ``strict=True`` uses ``cast``
    instead, which fails the job on the first unreadable value.  Release
    dates and other text fields are kept as text.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} columns, found {len(df.columns)}")
    out = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(src)
        if not isinstance(field.dataType, T.StringType):
            c = F.btrim(c.cast("string"), F.lit(" \t\r\n"))
            c = c.cast(field.dataType) if strict else c.try_cast(field.dataType)
        else:
            c = c.cast("string")
        out.append(c.alias(field.name))
    return df.select(*out)


def read_positional_parquet(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """Read a Parquet table whose columns are named by position (as written
    by a plain CSV converter) and conform it to table ``name``'s schema."""
    return conform(spark.read.parquet(path), schemas.TABLES[name], strict=strict)
