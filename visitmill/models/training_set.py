"""Training data, materialized once and partitioned so that the same rows and seed always produce the same model."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    stddev_pop,
    xxhash64,
)

from visitmill.functions.measures import total
from visitmill.operators.ordering import (
    compute_column_stats,
    numbered_as_laid_out,
    bucket_boundaries,
    values_at_ranks,
    with_random_position,
)
from visitmill.runtime import cached, checkpoint

N_FOLDS = 5

# MLlib trees do not support nulls. Codes, counters and date parts are non-negative, so one split isolates this sentinel.
MISSING_FEATURE = -1.0

# Row sampling depends on partitioning, so the partition count is derived from the row count, never from the cluster.
# Each partition shuffles a histogram per tree node, tens of megabytes per step regardless of its size. Only the first
# few partitions may therefore be small. More are added, FEW_PARTITIONS at a time, once the row count justifies the cost.
FEW_PARTITIONS, AMPLE_PARTITIONS = 12, 4_000
MIN_PARTITION_ROWS = 20_000
FULL_PARTITION_ROWS = 350_000
MAX_PARTITION_ROWS = 3_000_000


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, filling nulls with ``MISSING_FEATURE``."""
    elements_sql = ", ".join(
        f"coalesce(CAST(`{name}` AS double), {MISSING_FEATURE}D)" for name in features
    )
    return expr(f"CAST(array({elements_sql}) AS array<double>)")


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into a dense MLlib vector."""
    return array_to_vector(feature_array(features))


def _choose_num_partitions(n_rows: int) -> int:
    n_full_partitions = FEW_PARTITIONS * ceil(
        n_rows / (FEW_PARTITIONS * FULL_PARTITION_ROWS)
    )
    return max(
        1,
        min(n_rows // MIN_PARTITION_ROWS, n_full_partitions, AMPLE_PARTITIONS),
        ceil(n_rows / MAX_PARTITION_ROWS),
    )


def _count_rows_and_max_frequency(
    rows: DataFrame, column: Column | str
) -> tuple[int, int]:
    """Return the total row count and the count of the most frequent value of ``column``."""
    return rows.groupBy(column).count().agg(total("count"), F.max("count")).first()


def _lay_out(
    rows: DataFrame, features: Sequence[str], n_folds: int
) -> tuple[DataFrame, int]:
    """Repartition by content hash in one shuffle, then return the materialized, numbered rows and their count."""
    content_hash = xxhash64("row_id", feature_array(features))
    # Counting by session avoids computing features and gives an upper bound on the duplicates of any row.
    n_rows, max_duplicates = _count_rows_and_max_frequency(rows, "row_id")
    if n_rows < n_folds:
        raise ValueError(f"{n_rows} labelled rows are too few for {n_folds} folds")
    if max_duplicates > MAX_PARTITION_ROWS:
        _, max_duplicates = _count_rows_and_max_frequency(rows, content_hash)
    # Duplicate rows differ only by input position. Use it as a salt when there are too many for one task.
    salt = (
        [monotonically_increasing_id()] if max_duplicates > MAX_PARTITION_ROWS else []
    )
    # Let the shuffle and the sort compute the hash. As a column, it would be inlined into the whole-stage
    # codegen method and make it too large for the JVM to compile.
    partitioned_df = rows.repartition(
        _choose_num_partitions(n_rows), content_hash, *salt
    ).sortWithinPartitions("row_id", content_hash)
    return numbered_as_laid_out(partitioned_df)


def _consecutive_fold(rows: DataFrame, n_rows: int, n_folds: int) -> Column:
    """Assign folds in ``row_id`` order. ``position`` breaks boundary ties for sessions that the report fans out."""
    boundaries = bucket_boundaries(n_rows, n_folds)
    boundary_ids = values_at_ranks(
        rows, {"row_id": boundaries}, {"row_id": compute_column_stats(rows, "row_id")}
    ).values()
    counts_below = rows.agg(
        *(count_if(col("row_id") < boundary_id) for boundary_id in boundary_ids)
    ).first()
    fold = lit(0)
    for boundary, boundary_id, n_below in zip(boundaries, boundary_ids, counts_below):
        boundary_position = 0
        if boundary > n_below:
            tied_df = rows.filter(col("row_id") == boundary_id)
            stats = {"position": compute_column_stats(tied_df, "position")}
            (boundary_position,) = values_at_ranks(
                tied_df, {"position": [boundary - n_below]}, stats
            ).values()
        fold += expr(
            f"IF(row_id > {boundary_id}L OR (row_id = {boundary_id}L AND position >= {boundary_position}L), 1, 0)"
        )
    return fold


@dataclass(frozen=True)
class TrainingSet:
    """Materialized features with a ``label``, a gapless ``position`` and a ``fold``. Every fold spans all partitions."""

    rows: DataFrame
    n_rows: int
    features: tuple[str, ...]
    n_folds: int = N_FOLDS

    @classmethod
    def contiguous(
        cls, rows: DataFrame, features: Sequence[str], n_folds: int = N_FOLDS
    ) -> "TrainingSet":
        """Split the rows into equal folds in ``row_id`` order, so the last fold is also the standard holdout set."""
        indexed_df, n_rows = _lay_out(rows, features, n_folds)
        # Cache the IDs: finding the boundaries takes several scans, and materialized rows do not support column pruning.
        with cached(indexed_df.select("row_id", "position")) as ids_df:
            with_folds_df = indexed_df.withColumn(
                "fold", _consecutive_fold(ids_df, n_rows, n_folds)
            )
        return cls(with_folds_df, n_rows, tuple(features), n_folds)

    @classmethod
    def grouped_by(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        group_col: str,
        seed: int,
        n_folds: int = N_FOLDS,
    ) -> "TrainingSet":
        """Assign folds by hash, so that all rows with the same value of ``group_col`` share a fold."""
        indexed_df, n_rows = _lay_out(rows, features, n_folds)
        fold = pmod(xxhash64(lit(seed), group_col), lit(n_folds)).cast("int")
        return cls(
            indexed_df.withColumn("fold", fold), n_rows, tuple(features), n_folds
        )

    @classmethod
    def unfolded(cls, rows: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Put all rows in a single fold, for callers that need no holdout set or assign their own folds."""
        return cls.grouped_by(rows, features, "row_id", seed=0, n_folds=1)

    def using(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy with the same rows and folds that uses only ``features``."""
        return replace(self, features=tuple(features))

    def by_position(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by ``position`` so that joins with co-partitioned DataFrames need no further shuffle."""
        return rows.repartition(_choose_num_partitions(self.n_rows), "position").hint(
            "merge"
        )

    def values_of(self, columns: Sequence[str]) -> DataFrame:
        """Select ``position`` and ``columns``. ``with_shuffled`` reuses this projection while it is cached."""
        return self.rows.select("position", *columns)

    def with_shuffled(self, columns: Sequence[str], seed: str) -> "TrainingSet":
        """Permute each of ``columns`` independently across all rows, leaving other columns unchanged."""
        rows = self.by_position(self.rows.drop(*columns))
        for column in columns:
            values_df = self.values_of(columns).select(
                col("position").alias("_donor"), column
            )
            permuted_df = with_random_position(
                values_df, "_donor", f"{seed}/{column}"
            ).drop("_donor")
            rows = rows.join(self.by_position(permuted_df), "position")
        return replace(self, rows=checkpoint(rows.sortWithinPartitions("position")))

    def label_spread(self) -> float:
        """Return the population standard deviation of the labels, which is the RMSE of always predicting the mean."""
        return self.rows.agg(stddev_pop("label")).first()[0]

    def examples(self) -> DataFrame:
        """Return ``fold``, ``label`` and a ``features`` array, which is much cheaper to build and read than a vector."""
        return self.rows.select(
            "fold", "label", feature_array(self.features).alias("features")
        )

    def matrix(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager that caches ``fold``, ``label`` and the ``features`` vector."""
        return cached(
            self.rows.select(
                "fold", "label", feature_vector(self.features).alias("features")
            )
        )
