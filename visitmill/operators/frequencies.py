"""Compute value counts for multiple columns in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, posexplode

from visitmill.fields import get_display_name
from visitmill.functions.measures import n_sessions
from visitmill.functions.text import to_text
from visitmill.operators.ordering import top_k_per_group
from visitmill.runtime import create_summary_df


def unpivot_fields(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    missing: str | None = None,
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``field`` (the display name) and ``value_text``.

    Null values are dropped unless ``missing`` provides a fill value.
    """
    dtypes = dict(df.dtypes)
    text_array = array(*(to_text(column, dtypes[column]) for column in columns))
    names = ", ".join(f"'{get_display_name(column)}'" for column in columns)
    unpivoted = df.select(
        *keep, posexplode(text_array).alias("_index", "value_text")
    ).selectExpr(*keep, f"array({names})[_index] AS field", "value_text")
    return (
        unpivoted.filter("value_text IS NOT NULL")
        if missing is None
        else unpivoted.fillna({"value_text": missing})
    )


def count_values(
    df: DataFrame, columns: Sequence[str], missing: str | None = None
) -> DataFrame:
    """Count each distinct value of each column, returning ``field``, ``value_text`` and ``n_sessions``."""
    return (
        unpivot_fields(df, columns, missing=missing)
        .groupBy("field", "value_text")
        .agg(n_sessions())
    )


def add_missing_fields(summaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls to a per-``field`` summary for each column that had no values."""
    fields = create_summary_df(
        summaries.sparkSession,
        [(get_display_name(column),) for column in columns],
        "field string",
    )
    return fields.join(summaries, "field", "left")


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share_percent``, each value's percentage of its field's total session count."""
    # Safe to broadcast: one row per field, regardless of data size.
    totals = counts.groupBy("field").agg(F.sum("n_sessions").alias("_total"))
    return counts.join(broadcast(totals), "field").select(
        *counts.columns,
        (100.0 * col("n_sessions") / col("_total")).alias("share_percent"),
    )


def top_values_per_field(counts: DataFrame, k: int) -> DataFrame:
    """Return each field's ``k`` most frequent values with ``value_rank``, breaking ties by ascending ``value_text``."""
    return top_k_per_group(
        counts, "field", [desc("n_sessions"), "value_text"], k, "value_rank"
    )
