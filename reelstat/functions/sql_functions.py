"""Named functions for SQL text.

``period_label`` is registered as a SQL function whose body is a SQL
expression, so ``GROUP BY period_label(year)`` runs natively in generated code
with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_functions(spark: SparkSession, start: int = 2000, end: int = 2019, width: int = 5) -> None:
    """Register ``period_label(year INT) -> STRING`` for this session."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION period_label(y INT)
        RETURNS STRING
        RETURN CASE WHEN y BETWEEN {start} AND {end} THEN
            concat_ws('-', CAST(y - pmod(y - {start}, {width}) AS STRING),
                           CAST(y - pmod(y - {start}, {width}) + {width - 1} AS STRING))
        END
        """
    )


def register_views(spark: SparkSession, **tables) -> None:
    """Name DataFrames as temporary views so SQL text can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
