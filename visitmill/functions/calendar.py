"""Column expressions for visit dates and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    timestamp_add,
    weekday,
    when,
    year,
)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def parse_compact_date(column: str) -> Column:
    """Parse a yyyyMMdd column, returning null unless it is a valid eight-digit date. Date columns pass through."""
    # Both branches must be valid for either input type, and string is the only type both dates and integers cast to.
    text = f"CAST(`{column}` AS string)"
    value = f"try_cast({text} AS int)"
    parts = f"CAST({value} div 10000 AS int), CAST({value} div 100 % 100 AS int), {value} % 100"
    return expr(
        f"CASE WHEN typeof(`{column}`) = 'date' THEN try_cast({text} AS date) "
        f"WHEN {value} BETWEEN 10000000 AND 99999999 THEN CAST(try_make_timestamp_ntz({parts}, 0, 0, 0) AS date) END"
    )


def epoch_to_utc_timestamp(epoch_seconds: Column, step: int = 1) -> Column:
    """Convert epoch seconds to a UTC TIMESTAMP_NTZ, floored to ``step`` seconds; null outside years 1 to 9999."""
    floored_seconds = epoch_seconds - pmod(epoch_seconds, lit(step))
    timestamp = timestamp_add(
        "SECOND", floored_seconds, expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )
    return when(epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), timestamp)


def extract_date_parts(date: Column, prefix: str) -> dict[str, Column]:
    """Return year, month, day-of-month and weekday (Monday is 0) columns, keyed as ``<prefix>_year`` and so on."""
    return {
        f"{prefix}_year": year(date),
        f"{prefix}_month": month(date),
        f"{prefix}_day": dayofmonth(date),
        f"{prefix}_weekday": weekday(date),
    }
