"""Cumulative aggregates over a visitor's prior activity, without loading their full history into a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, shiftright

from visitmill.functions.measures import coalesce_zero

VISITOR_KEY = "full_visitor_id"
VISITOR_TIME_KEYS = [VISITOR_KEY, "visit_start_time"]

# A period spans 2^16 seconds (about 18 hours), so a visitor has at most 65,536 rows per period and 482 periods a year.
_PERIOD_BITS = 16


def with_prior_aggregates(
    events: DataFrame,
    event_time: Column,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the named ``sums`` and ``maxima``, aggregated over the visitor's rows with an earlier ``event_time``.

    ``events`` has one row per visitor and second, and should be materialized because it is read twice. One window runs
    within each period and another over the per-period totals. With no prior rows, sums are 0 and maxima are null.
    """
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    bucketed = events.withColumn("_period", shiftright(event_time, _PERIOD_BITS))
    prior_periods = (
        Window.partitionBy(VISITOR_KEY)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = (
        Window.partitionBy(VISITOR_KEY, "_period")
        .orderBy(event_time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    agg_exprs = (
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
    )
    period_totals = bucketed.groupBy(VISITOR_KEY, "_period").agg(*agg_exprs)
    prior_totals = period_totals.withColumns(
        {
            name: agg_fn(name).over(prior_periods)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    within_period = {
        name: agg_fn(value).over(prior_events)
        for name, (agg_fn, value) in aggregates.items()
    }
    return bucketed.join(prior_totals, [VISITOR_KEY, "_period"]).select(
        *events.columns,
        *(
            (coalesce_zero(name) + coalesce_zero(within_period[name])).alias(name)
            for name in sums
        ),
        *(greatest(name, within_period[name]).alias(name) for name in maxima or {}),
    )
