"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from visitmill.functions.text import quoted

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression wherever a lambda references it, and inlines projections into pushed-down
    filters. Either would make array processing quadratic in the array length.
    """
    return transform(array(value), body)[0]


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to each sliding window, in order. ``items`` should be a column reference or bound by ``let``."""
    first_items = F.slice(items, 1, greatest(size(items) - (window_size - 1), lit(0)))
    return transform(
        first_items,
        lambda first, i: func(
            first, *(items[i + offset] for offset in range(1, window_size))
        ),
    )


def sorted_array_contains(item: Column, sorted_array: Column) -> Column:
    """Binary search for ``item``; never returns null. Arguments should be column references or bound by ``let``."""

    def advance_index(index: Column, bit: Column) -> Column:
        probe_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, probe_index) <= item, probe_index).otherwise(
            index
        )

    bits = sequence(log2(array_size(sorted_array)).cast("int"), lit(0))
    return coalesce(
        get(sorted_array, aggregate(bits, lit(0), advance_index)) == item, lit(False)
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_cols
    )
