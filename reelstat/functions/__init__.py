"""Column functions: native Spark expressions, evaluated inside whole-stage codegen."""

from reelstat.functions.columns import (
    period_label,
    profit_pct,
    release_date_typed,
    release_year,
    utc_day,
    utc_year,
    word_count,
)
from reelstat.functions.sql_functions import register_functions

__all__ = [
    "period_label",
    "profit_pct",
    "register_functions",
    "release_date_typed",
    "release_year",
    "utc_day",
    "utc_year",
    "word_count",
]
