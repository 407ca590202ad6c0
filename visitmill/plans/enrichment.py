"""Enrichment jobs: join the external report to the sessions and build the feature table from both."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from visitmill.fields import MEASURE_COLUMNS
from visitmill.operators.encoding import (
    DictionaryEncoder,
    build_dictionary,
    count_categories,
)
from visitmill.operators.features import (
    FEATURES,
    TARGET_LEAKAGE_MEASURES,
    FeatureTable,
    join_encoded_report,
    join_report,
)
from visitmill.operators.flatten import (
    fields_by_split,
    flatten_typed,
    profile_leaves,
    undocumented_leaves,
)
from visitmill.sources.storage import claim_output_folder, write_splits
from visitmill.sources.tables import read_all_sessions, read_splits, read_table

ENRICHED_COLUMNS = (
    "row_id",
    "full_visitor_id",
    "visit_id",
    "matched",
    *MEASURE_COLUMNS,
)


def sessions_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the enrichment stage: join each session to its split's report rows, with dictionary-encoded measures.

    Writes ``enriched_train`` and ``enriched_test`` with every session field, and returns their IDs and measures.
    """
    reports = read_splits(spark, data_dir, "report")
    encoder = DictionaryEncoder(
        build_dictionary(count_categories(reports, MEASURE_COLUMNS))
    )
    # Join before flattening so that hot key detection does not have to parse any JSON.
    enriched_df = join_encoded_report(
        read_all_sessions(spark, data_dir), reports, encoder
    )
    leaves = fields_by_split(profile_leaves(read_all_sessions(spark, data_dir)))
    flat_df = flatten_typed(enriched_df, undocumented_leaves(chain(*leaves.values())))
    stored_df = write_splits(
        flat_df, claim_output_folder(spark, out_dir, "sessions_enrich"), "enriched"
    )
    return stored_df.select("split", *ENRICHED_COLUMNS)


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the train sessions to the report's raw measures, for inspection rather than modelling."""
    sessions, report = (
        read_table(spark, data_dir, name) for name in ("train_sessions", "train_report")
    )
    return join_report(sessions, report).select(*ENRICHED_COLUMNS)


def build_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Build the feature table from the session and report tables in ``data_dir``."""
    return FeatureTable.build(
        read_all_sessions(spark, data_dir), read_splits(spark, data_dir, "report")
    )


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the model input (the log revenue label and 43 numeric features) to ``features_<split>``."""
    features_df = build_features(spark, data_dir).rows.drop("revenue")
    return write_splits(
        features_df, claim_output_folder(spark, out_dir, "feature_table"), "features"
    )


def feature_label_split(
    spark: SparkSession,
    data_dir: str,
    exclude: tuple[str, ...] = TARGET_LEAKAGE_MEASURES,
) -> DataFrame:
    """Return the train label and the features not in ``exclude``, which defaults to those that leak the target."""
    features = [feature for feature in FEATURES if feature not in exclude]
    return build_features(spark, data_dir).train.selectExpr(
        "row_id", "label", *features
    )
