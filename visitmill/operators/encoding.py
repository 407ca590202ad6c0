"""Dictionary encoding of categorical columns.

A dictionary is a table of ``field``, ``value_text``, ``code`` and ``n_sessions``. High-cardinality fields such as click
ids and referral paths give it about as many rows as there are sessions, so it is built and applied as a DataFrame.
Only low-cardinality fields are collected to the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)

from visitmill.fields import MISSING_CATEGORY, get_display_name
from visitmill.functions.measures import coalesce_zero
from visitmill.functions.text import to_sql_literal, quoted, to_text
from visitmill.operators.frequencies import count_values
from visitmill.operators.joins import (
    get_broadcast_budget,
    fits_broadcast,
    repartition_for_join,
    skew_aware_left_join,
    estimate_row_bytes,
)
from visitmill.operators.ordering import with_position
from visitmill.runtime import checkpoint

DICTIONARY_SCHEMA = "field string, value_text string, code bigint, n_sessions bigint"

# Whole-stage codegen compiles consecutive broadcast joins into one method. At about twenty joins the method exceeds
# the JVM's size limit for JIT compilation and runs several times slower.
_JOINS_PER_METHOD = 10
# Fields within these entry and byte limits are encoded with a map literal, which Spark searches linearly.
MAX_LITERAL_ENTRIES = 256
MAX_LITERAL_BYTES = 64 << 10
# Each join retains its entire broadcast table, so a field above this fraction of the budget is broadcast separately.
_OWN_BROADCAST_SHARE = 1 / 16


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value to encode, treating missing values as their own category."""
    return count_values(df, columns, missing=MISSING_CATEGORY)


def build_dictionary(counts: DataFrame) -> DataFrame:
    """Assign zero-based codes to each field's values in code point order."""
    indexed = with_position(counts, ["value_text"], within="field").rows
    return indexed.selectExpr("field", "value_text", "position AS code", "n_sessions")


def build_new_entries(dictionary: DataFrame, counts: DataFrame) -> DataFrame:
    """Build entries for values not in ``dictionary``, continuing from each field's highest code."""
    unseen = build_dictionary(
        counts.join(dictionary, ["field", "value_text"], "left_anti")
    )
    # Safe to broadcast: one row per field, regardless of dictionary size.
    next_codes = dictionary.groupBy("field").agg(
        (F.max("code") + 1).alias("_next_code")
    )
    return (
        unseen.join(broadcast(next_codes), "field", "left")
        .withColumn("code", col("code") + coalesce_zero("_next_code"))
        .drop("_next_code")
    )


@dataclass(frozen=True)
class DictionaryEncoder:
    """Encodes categorical columns using a dictionary.

    Most fields have low cardinality, such as device type, and are encoded without a join. For the other fields, the
    most frequent entries are broadcast up to the budget, which usually covers all of them. The remainder is looked up
    with a shuffle join. That join salts hot keys, since a value missing from the dictionary can still be frequent.
    """

    dictionary: DataFrame

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the values in ``columns`` with their codes. Values not in the dictionary become null."""
        min_frequency, overflow_fields = self._broadcast_cut
        dtypes = dict(df.dtypes)
        missing = lit(MISSING_CATEGORY)
        text_df = df.withColumns(
            {
                column: coalesce(to_text(column, dtypes[column]), missing)
                for column in columns
            }
        )
        maps = self._literal_maps
        join_columns = [
            column for column in columns if get_display_name(column) not in maps
        ]
        map_lookups = {
            f"_code_{c}": maps[get_display_name(c)][col(quoted(c))]
            for c in columns
            if c not in join_columns
        }
        encoded = self._look_up_frequent(
            text_df.withColumns(map_lookups), join_columns, min_frequency
        )
        overflow_columns = [
            column
            for column in join_columns
            if get_display_name(column) in overflow_fields
        ]
        if overflow_columns:
            encoded = self._look_up_rare(
                encoded.drop(*set(columns) - set(overflow_columns)),
                overflow_columns,
                min_frequency,
            )
        return encoded.select(
            *(quoted(f"_code_{c}" if c in columns else c) for c in df.columns)
        ).toDF(*df.columns)

    @cached_property
    def _classes(self) -> list[Row]:
        """Entry count and estimated bytes per field and power-of-two frequency bucket."""
        magnitude = (length(F.bin("n_sessions")) - 1).alias("magnitude")
        agg_exprs = count("*").alias("n_entries"), F.sum(
            estimate_row_bytes(self.dictionary)
        ).alias("size")
        return self.dictionary.groupBy("field", magnitude).agg(*agg_exprs).collect()

    @cached_property
    def _literal_maps(self) -> dict[str, Column]:
        """A value-to-code map literal for each low-cardinality field, ordered by descending frequency."""
        n_entries = Counter()
        sizes = Counter()
        pairs = defaultdict(list)
        for bucket in self._classes:
            n_entries[bucket.field] += bucket.n_entries
            sizes[bucket.field] += bucket.size
        max_bytes = min(
            MAX_LITERAL_BYTES, get_broadcast_budget(self.dictionary.sparkSession)
        )
        small_fields = [
            field
            for field in sizes
            if n_entries[field] <= MAX_LITERAL_ENTRIES and sizes[field] <= max_bytes
        ]
        # Hex-encode the values so that invalid UTF-8 survives the round trip through the driver.
        hex_entries = self.dictionary.filter(
            col("field").isin(small_fields)
        ).withColumn("value_text", F.hex("value_text"))
        for entry in sorted(
            hex_entries.collect(), key=lambda entry: (-entry.n_sessions, entry.code)
        ):
            pairs[entry.field].append(
                f"CAST(X'{entry.value_text}' AS string), {entry.code}L"
            )
        return {
            field: expr(f"map({', '.join(field_pairs)})")
            for field, field_pairs in pairs.items()
        }

    @cached_property
    def _broadcast_cut(self) -> tuple[int, set[str]]:
        """The minimum frequency for an entry to be broadcast, and the fields with entries below that threshold."""
        remaining_bytes = get_broadcast_budget(self.dictionary.sparkSession)
        for bucket in sorted(self._classes, key=lambda bucket: -bucket.magnitude):
            remaining_bytes -= bucket.size
            if remaining_bytes < 0:
                overflow_fields = {
                    other.field
                    for other in self._classes
                    if other.magnitude <= bucket.magnitude
                }
                return 2 << bucket.magnitude, overflow_fields
        return 0, set()

    def _broadcasts(
        self, fields: Sequence[str], min_frequency: int
    ) -> dict[str, DataFrame]:
        """Return a broadcast lookup table of frequent entries for each field. Small fields share one table."""
        frequent = self.dictionary.filter(col("n_sessions") >= min_frequency).select(
            "field", "value_text", "code"
        )
        sizes = Counter()
        max_bytes = (
            get_broadcast_budget(self.dictionary.sparkSession) * _OWN_BROADCAST_SHARE
        )
        for bucket in self._classes:
            if 1 << bucket.magnitude >= min_frequency:
                sizes[bucket.field] += bucket.size
        shared_fields = [field for field in fields if sizes[field] <= max_bytes]
        groups = {
            field: shared_fields if field in shared_fields else [field]
            for field in fields
        }
        return {
            field: broadcast(frequent.filter(col("field").isin(group)))
            for field, group in groups.items()
        }

    def _look_up_frequent(
        self, df: DataFrame, columns: Sequence[str], min_frequency: int
    ) -> DataFrame:
        lookups = self._broadcasts(
            [get_display_name(column) for column in columns], min_frequency
        )
        for start in range(0, len(columns), _JOINS_PER_METHOD):
            chunk = columns[start : start + _JOINS_PER_METHOD]
            # Pass the field names through a lambda to block constant folding and inline codegen. Spark then cannot
            # filter the dictionary per join, so it broadcasts it only once, and each chunk compiles to its own method.
            names = ", ".join(
                to_sql_literal(get_display_name(column)) for column in chunk
            )
            df = df.withColumn(
                "_fields", expr(f"transform(array({names}), name -> name)")
            )
            for index, column in enumerate(chunk):
                lookup = lookups[get_display_name(column)].toDF(
                    f"_field_{column}", f"_text_{column}", f"_code_{column}"
                )
                join_condition = expr(
                    f"`_field_{column}` = _fields[{index}] AND `_text_{column}` = `{column}`"
                )
                df = df.join(lookup, join_condition, "left")
        return df

    def _look_up_rare(
        self, encoded: DataFrame, columns: Sequence[str], min_frequency: int
    ) -> DataFrame:
        # Join only the unencoded values to the dictionary, so the wide rows are shuffled only once.
        unencoded = {
            column: expr(f"IF(`_code_{column}` IS NULL, `{column}`, NULL)")
            for column in columns
        }
        encoded = checkpoint(
            encoded.withColumns({**unencoded, "_serial": monotonically_increasing_id()})
        )
        pairs = ", ".join(
            f"'{get_display_name(column)}', `{column}`" for column in columns
        )
        pending = encoded.selectExpr(
            "_serial", f"stack({len(columns)}, {pairs}) AS (field, value_text)"
        ).dropna()
        join_keys = ["field", "value_text"]
        rare_entries = self.dictionary.filter(col("n_sessions") < min_frequency)
        # A micro-batch has few values to look up, so broadcasting them avoids shuffling the dictionary.
        if fits_broadcast(pending):
            matches = broadcast(pending).join(rare_entries, join_keys)
        else:
            matches = skew_aware_left_join(
                pending, rare_entries, join_keys, spread_by=["_serial"], bounded=True
            )
        n_rows = encoded.count()
        encoded, matches = (
            repartition_for_join(side, ["_serial"], n_rows)
            for side in (encoded, matches)
        )
        rare_codes = matches.groupBy("_serial").agg(
            *(
                expr(
                    f"max(IF(field = '{get_display_name(c)}', code, NULL)) AS `_rare_{c}`"
                )
                for c in columns
            )
        )
        return encoded.join(rare_codes, "_serial", "left").withColumns(
            {
                f"_code_{column}": coalesce(f"_code_{column}", f"_rare_{column}")
                for column in columns
            }
        )
