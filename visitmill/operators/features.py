"""Build the model's numeric features from parsed sessions and the external report."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, log1p, when

from visitmill.fields import CATEGORICAL_COLUMNS, COUNTER_COLUMNS, MEASURE_COLUMNS
from visitmill.functions.measures import (
    high_activity_flag,
    log_revenue,
    pageviews_per_hit,
)
from visitmill.functions.text import parse_canonical_integer, visit_key
from visitmill.operators.common_cells import look_up_fields
from visitmill.operators.encoding import (
    DictionaryEncoder,
    build_dictionary,
    count_categories,
)
from visitmill.operators.extract import select_fields, with_defaults, with_time_features
from visitmill.operators.joins import broadcast_if_small, skew_aware_left_join
from visitmill.runtime import checkpoint

# Referral paths are long, nearly unique and have no predictive value.
MODEL_CATEGORIES = tuple(
    category for category in CATEGORICAL_COLUMNS if category != "referral_path"
)
DATE_PARTS = (
    "visit_year",
    "visit_month",
    "visit_day",
    "visit_weekday",
    "start_month",
    "start_day",
    "start_weekday",
)
FEATURES = (
    *MODEL_CATEGORIES,
    *MEASURE_COLUMNS,
    "visit_number",
    *COUNTER_COLUMNS,
    "is_mobile",
    *DATE_PARTS,
    "pageviews_per_hit",
    "is_high_hits",
)
# These report measures record the purchase itself, so they leak the label.
TARGET_LEAKAGE_MEASURES = ("report_revenue", "transaction_count")

SESSION_KEYS = (
    "split",
    "row_id",
    "full_visitor_id",
    "visit_id",
    "visit_date",
    "visit_number",
    "visit_start_time",
)


def fill_train_revenue(sessions: DataFrame) -> DataFrame:
    """Fill null ``revenue`` with 0 for train sessions. Set it to null for test sessions, where it is unknown."""
    return sessions.withColumn(
        "revenue", expr("IF(split = 'train', coalesce(revenue, 0), NULL)")
    )


def parse_sessions(
    sessions: DataFrame,
    categories: tuple[str, ...] = MODEL_CATEGORIES,
    is_stored: bool = False,
) -> DataFrame:
    """Extract the keys, categories, counters and revenue from raw sessions that have a ``split`` column.

    Set ``is_stored`` if the input is cheap to re-read; JSON strings shared by many sessions are then parsed only once.
    """
    select_fn = look_up_fields if is_stored else select_fields
    return fill_train_revenue(
        select_fn(
            sessions,
            *SESSION_KEYS,
            *categories,
            "is_mobile",
            *COUNTER_COLUMNS,
            "revenue",
        )
    )


def with_visit_id(report: DataFrame) -> DataFrame:
    """Add ``visit_id``, parsed from each report row's visit key if that key is a canonical decimal integer."""
    return report.withColumn(
        "visit_id", parse_canonical_integer(visit_key("client_id"))
    )


def filter_report_to_sessions(report: DataFrame, sessions: DataFrame) -> DataFrame:
    """Filter the report to the visits in ``sessions``. For a micro-batch the result is small at any report size."""
    visit_ids = broadcast_if_small(sessions.select("visit_id").distinct())
    return (
        with_visit_id(report)
        .join(visit_ids, "visit_id", "left_semi")
        .select(*report.columns)
    )


def join_report(sessions: DataFrame, report: DataFrame) -> DataFrame:
    """Left join the report's measures onto sessions and add a ``matched`` flag. Multiple matches yield multiple rows.

    If the report has a ``split`` column, it is included in the join key.
    """
    join_keys = ["split", "visit_id"] if "split" in report.columns else ["visit_id"]
    measures = with_visit_id(report).select(
        *join_keys, lit(True).alias("matched"), *MEASURE_COLUMNS
    )
    enriched = skew_aware_left_join(
        sessions, measures, join_keys, spread_by=["row_id"], fans_out=True, bounded=True
    )
    return enriched.withColumn("matched", col("matched").isNotNull())


def join_encoded_report(
    sessions: DataFrame, report: DataFrame, encoder: DictionaryEncoder
) -> DataFrame:
    """Apply ``join_report`` with encoded measures. Unmatched sessions get 0 and can be identified by ``matched``.

    A measure value not in the dictionary stays null, so that it is not confused with the value encoded as 0.
    """
    enriched = join_report(sessions, encoder.encode(report, MEASURE_COLUMNS))
    return enriched.withColumns(
        {measure: expr(f"IF(matched, {measure}, 0)") for measure in MEASURE_COLUMNS}
    )


def derive_features(enriched: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive ``label`` and ``FEATURES`` from encoded rows.

    The result also keeps ``split``, ``row_id``, ``full_visitor_id``, ``revenue`` and ``extra_columns``.
    """
    filled = with_defaults(
        with_time_features(enriched), numbers=["pageviews", "bounces", "new_visits"]
    )
    pageviews = col("pageviews")
    hits = col("hits")
    derived = filled.withColumns(
        {
            "label": when(col("split") == "train", log_revenue()),
            "report_revenue": log1p("report_revenue"),
            "is_mobile": col("is_mobile").cast("int"),
            "pageviews_per_hit": pageviews_per_hit(pageviews, hits),
            "is_high_hits": high_activity_flag(pageviews, hits),
        }
    )
    return derived.selectExpr(
        "split",
        "row_id",
        "full_visitor_id",
        "revenue",
        "label",
        *FEATURES,
        *extra_columns,
    )


def build_feature_dictionary(parsed: DataFrame, reports: DataFrame) -> DataFrame:
    """Build a single dictionary covering the session categories and the report measures."""
    return build_dictionary(
        count_categories(parsed, MODEL_CATEGORIES).union(
            count_categories(reports, MEASURE_COLUMNS)
        )
    )


def featurize(
    parsed: DataFrame, reports: DataFrame, encoder: DictionaryEncoder
) -> DataFrame:
    """Build feature rows using an existing dictionary, e.g. to score sessions that arrive after training."""
    return derive_features(
        join_encoded_report(encoder.encode(parsed, MODEL_CATEGORIES), reports, encoder)
    )


@dataclass(frozen=True)
class FeatureTable:
    """Feature rows for both splits and the dictionary used to encode them. Each split is encoded on first access."""

    readable: DataFrame
    reports: DataFrame
    encoder: DictionaryEncoder

    @classmethod
    def build(cls, sessions: DataFrame, reports: DataFrame) -> "FeatureTable":
        """Build from raw sessions and reports, both with a ``split``. The JSON is parsed once for both passes."""
        parsed = checkpoint(parse_sessions(sessions, is_stored=True))
        return cls(
            parsed,
            reports,
            DictionaryEncoder(build_feature_dictionary(parsed, reports)),
        )

    @property
    def dictionary(self) -> DataFrame:
        return self.encoder.dictionary

    @cached_property
    def rows(self) -> DataFrame:
        return featurize(self.readable, self.reports, self.encoder)

    @cached_property
    def train(self) -> DataFrame:
        return self._rows_of("train")

    @cached_property
    def test(self) -> DataFrame:
        return self._rows_of("test")

    def _rows_of(self, split: str) -> DataFrame:
        in_split = col("split") == split
        return featurize(
            self.readable.filter(in_split), self.reports.filter(in_split), self.encoder
        )
