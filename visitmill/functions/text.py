"""Conversions between strings and typed values. Malformed input returns null instead of raising an error."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, regexp_extract, split, translate, when

MICROS_PER_CENT = 10_000


def quoted(column: str) -> str:
    """Backtick-quote a column name so Spark treats dots and other special characters literally."""
    return "`" + column.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Format text as a SQL string literal. The dollar sign is escaped because Spark expands ``${...}`` in SQL."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def to_number(text: Column | str) -> Column:
    """Parse a string of 1 to 15 ASCII digits as a bigint."""
    return regexp_extract(text, r"\A[0-9]{1,15}\z", 0).try_cast("bigint")


def to_text(column: str, data_type: str) -> Column:
    """Cast a column to string, formatting booleans as 'True' and 'False'."""
    if data_type == "boolean":
        return F.expr(
            f"CASE `{column}` WHEN true THEN 'True' WHEN false THEN 'False' END"
        )
    return F.expr(f"CAST(`{column}` AS string)")


def money_to_micros(amount: Column | str) -> Column:
    """Parse an amount such as '$1,234.50' into micros (millionths of the currency unit)."""
    valid_amount = regexp_extract(amount, r"\A\$([0-9,]{1,11}\.[0-9]{2})\z", 1)
    return translate(valid_amount, ",.", "").try_cast("bigint") * MICROS_PER_CENT


def visit_key(client_id: Column | str) -> Column:
    """Extract the part of a client ID after the first dot."""
    return get(split(client_id, r"\.", 2), 1)


def parse_canonical_integer(text: Column) -> Column:
    """Parse an integer in canonical decimal form. Leading zeros, redundant signs or whitespace return null."""
    number = text.try_cast("bigint")
    return when(number.cast("string") == text, number)


def row_digest(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 digest to use in place of wide rows in shuffles and streaming state.

    Values are length-prefixed to distinguish nulls, empty strings and values that contain the separator.
    """
    cast_exprs = [f"CAST(`{column}` AS string)" for column in columns]
    encoded_fields = ", ".join(
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in cast_exprs
    )
    return F.expr(f"unhex(sha2(concat({encoded_fields}), 256))")
