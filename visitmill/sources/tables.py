"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or folder in the data folder."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from visitmill.fields import MEASURE_COLUMNS, SPLITS

FOLD_SCORES = tuple(f"fold_{fold}" for fold in range(5))

SESSION_SCHEMA = (
    "row_id bigint, channel_grouping string, visit_date bigint, device string, full_visitor_id string, "
    "geo_network string, session_id string, totals string, traffic_source string, visit_id bigint, "
    "visit_number bigint, visit_start_time bigint"
)
REPORT_SCHEMA = ", ".join(
    f"{column} string" for column in ("client_id", *MEASURE_COLUMNS)
)
SCHEMAS = {
    "train_sessions": SESSION_SCHEMA,
    "test_sessions": SESSION_SCHEMA,
    "late_sessions": SESSION_SCHEMA,
    "train_report": REPORT_SCHEMA,
    "test_report": REPORT_SCHEMA,
    "train_scores": "row_id bigint, prediction double",
    "test_scores": "row_id bigint, full_visitor_id string, "
    + ", ".join(f"{fold} double" for fold in FOLD_SCORES),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_for_parsing(sessions: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan would use at most half of them; otherwise skip the shuffle.

    The JSON columns compress about 20x, so even a few input partitions are expensive to parse.
    """
    n_cores = sessions.sparkSession.sparkContext.defaultParallelism
    return (
        sessions.repartition(n_cores, "row_id")
        if 2 * sessions.rdd.getNumPartitions() <= n_cores
        else sessions
    )


def read_sessions(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Read one split's sessions, repartitioning for JSON parsing if needed."""
    return repartition_for_parsing(read_table(spark, data_dir, f"{split}_sessions"))


def read_sessions_by_split(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the train and test sessions without repartitioning, keyed by split."""
    return {split: read_table(spark, data_dir, f"{split}_sessions") for split in SPLITS}


def union_splits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the splits by column name, adding a leading ``split`` column. Missing columns are filled with nulls."""
    split_dfs = [
        df.select(lit(split).alias("split"), "*") for split, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), split_dfs
    )


def read_splits(spark: SparkSession, data_dir: str, table_type: str) -> DataFrame:
    """Read and union the train and test tables of ``table_type``, either 'sessions' or 'report'."""
    return union_splits(
        {
            split: read_table(spark, data_dir, f"{split}_{table_type}")
            for split in SPLITS
        }
    )


def read_all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the train and test sessions, repartitioning for JSON parsing if needed."""
    return repartition_for_parsing(read_splits(spark, data_dir, "sessions"))
