"""Cleaning jobs: flatten sessions, drop uninformative columns, fill missing values and encode categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitmill.fields import CATEGORICAL_COLUMNS, COUNTER_COLUMNS, JSON_FIELDS, SPLITS
from visitmill.functions.text import quoted, to_number
from visitmill.operators.encoding import (
    DictionaryEncoder,
    build_dictionary,
    count_categories,
)
from visitmill.operators.extract import select_fields, with_defaults, with_time_features
from visitmill.operators.features import SESSION_KEYS, fill_train_revenue
from visitmill.operators.flatten import (
    fields_by_split,
    flatten,
    flatten_typed,
    profile_fields,
    get_paths_to_drop,
    undocumented_leaves,
)
from visitmill.runtime import checkpoint
from visitmill.sources.storage import claim_output_folder, write_table, write_tables
from visitmill.sources.tables import (
    read_all_sessions,
    read_sessions,
    read_splits,
    read_sessions_by_split,
    union_splits,
)

# Categorical columns, plus the ID and counters that can also be treated as categorical.
VOCABULARY_COLUMNS = (
    *CATEGORICAL_COLUMNS,
    "visit_id",
    "bounces",
    "new_visits",
    "pageviews",
)


def sessions_clean_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the cleaning stage: flatten both splits and encode their categorical columns with a shared dictionary.

    Writes ``readable_<split>``, ``encoded_<split>`` and ``dictionary``, reading each back for subsequent steps. The
    written sessions omit fields that are constant in train or uninformative; the returned DataFrame always has the
    same columns.
    """
    output_path = claim_output_folder(spark, out_dir, "sessions_clean_encode")
    fields = fields_by_split(
        profile_fields(
            {split: read_sessions(spark, data_dir, split) for split in SPLITS}
        )
    )
    dropped_paths = get_paths_to_drop(fields["train"])
    retained_fields = {
        split: [field for field in fields[split] if field.path not in dropped_paths]
        for split in SPLITS
    }
    extra_leaves = undocumented_leaves(
        retained_fields["train"] + retained_fields["test"]
    )
    path_to_column = {
        leaf.path: column for column, leaf in (JSON_FIELDS | extra_leaves).items()
    }
    columns = {
        split: [
            "row_id",
            *(
                path_to_column.get(field.path, field.path)
                for field in retained_fields[split]
            ),
        ]
        for split in SPLITS
    }
    result_cols = (
        *SESSION_KEYS,
        *CATEGORICAL_COLUMNS,
        "is_mobile",
        *COUNTER_COLUMNS,
        "revenue",
    )
    all_result_cols_written = set(result_cols) <= {"split", *columns["train"]} & {
        "split",
        "revenue",
        *columns["test"],
    }

    def write_pruned_splits(df: DataFrame, prefix: str) -> DataFrame:
        pruned_tables = {
            f"{prefix}_{s}": df.filter(col("split") == s).select(
                *map(quoted, columns[s])
            )
            for s in SPLITS
        }
        stored_df = union_splits(
            dict(zip(SPLITS, write_tables(spark, pruned_tables, output_path).values()))
        )
        return stored_df if all_result_cols_written else df

    flat_df = flatten_typed(
        read_all_sessions(spark, data_dir).drop("session_id"), extra_leaves
    )
    readable_df = write_pruned_splits(fill_train_revenue(flat_df), "readable")
    dictionary = write_table(
        build_dictionary(count_categories(readable_df, CATEGORICAL_COLUMNS)),
        f"{output_path}/dictionary",
    )
    return write_pruned_splits(
        DictionaryEncoder(dictionary).encode(readable_df, CATEGORICAL_COLUMNS),
        "encoded",
    ).selectExpr(*result_cols)


def drop_constant_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten and write both splits, dropping fields that are constant in train or uninformative.

    Returns the retained fields of each split.
    """
    profile = checkpoint(profile_fields(read_sessions_by_split(spark, data_dir)))
    fields = fields_by_split(profile)
    dropped_paths = get_paths_to_drop(fields["train"])
    retained_fields = {
        split: [field for field in fields[split] if field.path not in dropped_paths]
        for split in SPLITS
    }
    pruned_tables = {
        f"pruned_{split}": flatten(
            read_sessions(spark, data_dir, split), retained_fields[split]
        )
        for split in SPLITS
    }
    write_tables(
        spark,
        pruned_tables,
        claim_output_folder(spark, out_dir, "drop_constant_columns"),
    )
    return profile.filter(~col("field").isin(dropped_paths)).select(
        "split", "field", "n_values"
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the train sessions for reporting: 'N/A' for traffic fields and 0 for counters."""
    ad_cols = ("ad_content", "slot", "is_video_ad", "ad_network_type", "gcl_id")
    string_cols = (*ad_cols, "is_true_direct", "referral_path", "keyword")
    numeric_cols = ("page", "bounces", "new_visits", "pageviews", "revenue")
    sessions = select_fields(
        read_sessions(spark, data_dir), "row_id", *string_cols, *numeric_cols
    )
    return with_defaults(
        sessions.withColumn("page", to_number("page")), string_cols, numeric_cols
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train sessions with a valid date and non-null revenue and pageviews."""
    return select_fields(
        read_sessions(spark, data_dir), "row_id", "day", "revenue", "pageviews"
    ).dropna()


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from each session's local date and UTC start time."""
    time_cols = ("visit_date", "visit_start_time")
    sessions = read_splits(spark, data_dir, "sessions").select(
        "split", "row_id", *time_cols
    )
    return with_time_features(sessions).drop(*time_cols)


def joint_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the encoding dictionary for ``VOCABULARY_COLUMNS``, shared by the train and test splits."""
    categories_df = select_fields(
        read_all_sessions(spark, data_dir), *VOCABULARY_COLUMNS, numbers_as_text=True
    )
    dictionary = build_dictionary(count_categories(categories_df, VOCABULARY_COLUMNS))
    return write_table(
        dictionary,
        f"{claim_output_folder(spark, out_dir, 'joint_vocabulary')}/dictionary",
    ).drop("n_sessions")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode ``VOCABULARY_COLUMNS`` in all sessions, for models that expect IDs and counters as ordinal codes."""
    sessions = read_all_sessions(spark, data_dir)
    categories_df = checkpoint(
        select_fields(
            sessions, "split", "row_id", *VOCABULARY_COLUMNS, numbers_as_text=True
        )
    )
    return DictionaryEncoder(
        build_dictionary(count_categories(categories_df, VOCABULARY_COLUMNS))
    ).encode(categories_df, VOCABULARY_COLUMNS)
