"""Infer the schema of raw sessions and flatten them to one column per field."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from visitmill.fields import (
    JSON_COLUMNS,
    JSON_FIELDS,
    SCALAR_COLUMNS,
    SPLITS,
    JsonFieldType,
    JsonField,
)
from visitmill.functions import json_cells
from visitmill.operators.extract import with_leaves
from visitmill.runtime import checkpoint
from visitmill.sources.tables import union_splits

# Exceeding this many fields in a split suggests that ids are used as JSON keys, and such data cannot be flattened.
FLAT_COLUMNS_SETTING = "spark.visitmill.maxFlatColumns"
DEFAULT_FLAT_COLUMNS = 10_000
# Nesting levels expanded per pass. The exports have two.
LEVELS_PER_PASS = 3
# The longest JSON column only describes device types, so it has a few hundred distinct values, each parsed once.
REPEATING_CELL = "device"
# For the other JSON columns, each task buffers this many bytes at a time and deduplicates them before parsing.
HELD_CELL_BYTES = 64 << 20

# Fields that are not constant but are still of no use to the model.
UNUSED_FIELDS = ("session_id", "traffic_source.campaignCode")


class Field(NamedTuple):
    """A column of a flattened table: either a scalar column or a JSON leaf field named by its path."""

    path: str
    kind: str
    is_constant: bool = False


def profile_fields(sessions: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the scalar columns and all JSON leaf fields at any depth, returning one row per split and field.

    The columns are ``split``, ``field`` (the path), ``kind``, ``n_values``, ``min_text``, ``max_text``, ``n_rows`` and
    ``is_constant``. A constant field has one distinct value, counting null as a value.
    """
    scalar_profile = union_splits(
        {split: _profile_plain(df) for split, df in sessions.items()}
    )
    profile = scalar_profile.unionByName(
        profile_leaves(union_splits(sessions)), allowMissingColumns=True
    )
    # Each window partition is small: a split's profile has only one row per flattened column.
    return profile.withColumn(
        "n_rows", F.max("n_rows").over(Window.partitionBy("split"))
    ).withColumn(
        "is_constant",
        expr(
            "n_rows > 0 AND (n_values = 0 OR (n_values = n_rows AND min_text = max_text))"
        ),
    )


def _profile_plain(sessions: DataFrame) -> DataFrame:
    dtypes = dict(sessions.dtypes)
    summaries = ", ".join(
        f"struct('{column}' AS field, '{'text' if dtypes[column] == 'string' else 'integer'}' AS kind, "
        f"count({column}) AS n_values, CAST(min({column}) AS string) AS min_text, "
        f"CAST(max({column}) AS string) AS max_text, count(*) AS n_rows)"
        for column in SCALAR_COLUMNS
    )
    return sessions.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def profile_leaves(sessions: DataFrame) -> DataFrame:
    """Profile the JSON leaves of sessions with a ``split``, like ``profile_fields`` minus ``n_rows`` and ``is_constant``.

    JSON columns containing ids, paths or amounts are parsed and aggregated map-side, so each task shuffles one row per
    field and per device type. Only objects nested deeper than ``LEVELS_PER_PASS`` need another pass, and they are
    deduplicated first.
    """
    stack_args = [
        f"'{column}', {column}" for column in JSON_COLUMNS if column != REPEATING_CELL
    ]
    unpivoted = sessions.selectExpr(
        "split", f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, object)"
    )
    device_counts = sessions.groupBy(
        "split", lit(REPEATING_CELL).alias("field"), REPEATING_CELL
    ).count()
    objects = _preaggregate_locally(unpivoted).union(device_counts)
    summaries = []
    while not summaries or not objects.isEmpty():
        summaries.append(checkpoint(summarise_members(objects)))
        objects = summaries[-1].filter("object IS NOT NULL")
    return (
        reduce(DataFrame.unionByName, summaries)
        .filter("object IS NULL")
        .select("split", "field", "kind", "n_values", "min_text", "max_text")
    )


def _preaggregate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each task's buffer, without a shuffle, and record their count in ``n_values``."""
    columns = df.columns
    max_buffer_bytes = HELD_CELL_BYTES

    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        counts = (
            pa.Table.from_batches(buffer)
            .group_by(columns, use_threads=False)
            .aggregate([([], "count_all")])
        )
        return (
            counts.select(columns)
            .append_column("n_values", counts["count_all"])
            .to_batches()
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield from aggregate_buffer(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from aggregate_buffer(buffer)

    return df.mapInArrow(
        aggregate_partition, f"{df.schema.toNullable().toDDL()}, n_values bigint"
    )


def summarise_members(objects: DataFrame) -> DataFrame:
    """Expand count-weighted JSON objects into one summary row per leaf path and one weighted row per unexpanded object."""
    values = objects.selectExpr(
        "split", "n_values", "field", "object AS value", "'OBJECT' AS type"
    )
    for _ in range(LEVELS_PER_PASS):
        values = _explode_objects(values)
    return (
        values.withColumn(
            "text", expr(json_cells.json_value_to_string("value", "type"))
        )
        .groupBy(
            "split", "field", expr("IF(type = 'OBJECT', value, NULL)").alias("object")
        )
        .agg(
            # collect_set makes Spark use hash aggregation. With only the string min/max it would sort every value.
            expr(
                "IF(collect_set(IF(text IS NULL, NULL, type)) = array('BOOLEAN'), 'boolean', 'text')"
            ).alias("kind"),
            expr("sum(IF(value IS NULL, 0, n_values))").alias("n_values"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )


def _explode_objects(values: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per member, leaving other values unchanged."""
    members = f"transform(array({json_cells.parse_json_map('value')}), one -> {json_cells.content('one', 'value')})[0]"
    exploded = values.selectExpr(
        "*", f"explode_outer(IF(type = 'OBJECT', {members}, NULL)) AS (key, member)"
    )
    return exploded.filter(
        "type IS DISTINCT FROM 'OBJECT' OR key IS NOT NULL"
    ).selectExpr(
        "split",
        "n_values",
        "IF(type = 'OBJECT', concat(field, '.', key), field) AS field",
        "IF(type = 'OBJECT', member, value) AS value",
        f"IF(type = 'OBJECT', {json_cells.infer_json_type('member', 'value', ['key'])}, type) AS type",
    )


def fields_by_split(profile: DataFrame) -> Mapping[str, list[Field]]:
    """Collect each split's flattened schema from the output of ``profile_fields`` or ``profile_leaves``.

    Raises ``ValueError`` rather than dropping fields if a split has more than ``FLAT_COLUMNS_SETTING`` allows.
    """
    max_columns = int(
        profile.sparkSession.conf.get(FLAT_COLUMNS_SETTING, str(DEFAULT_FLAT_COLUMNS))
    )
    columns = [
        column
        for column in ("field", "kind", "is_constant")
        if column in profile.columns
    ]
    fields = defaultdict(list)
    for split, *field in (
        profile.select("split", *columns)
        .orderBy("field")
        .take(len(SPLITS) * max_columns + 1)
    ):
        fields[split].append(Field(*field))
        if len(fields[split]) > max_columns:
            raise ValueError(
                f"the {split} sessions have more than {max_columns} fields, too many for a flat table"
            )
    return fields


def undocumented_leaves(fields: Iterable[Field]) -> dict[str, JsonField]:
    """Return the distinct leaf fields not in ``JSON_FIELDS``. Fields that are boolean in only some splits become text."""
    known_paths = {leaf.path for leaf in JSON_FIELDS.values()}
    kinds = defaultdict(set)
    for field in fields:
        if field.path not in known_paths:
            kinds[field.path].add(field.kind)
    return as_leaves(
        Field(path, "boolean" if kinds[path] == {"boolean"} else "text")
        for path in sorted(kinds)
    )


def get_paths_to_drop(train_fields: Sequence[Field]) -> set[str]:
    """Return the paths to drop from every split: unused fields and those constant in train, the only split used to fit."""
    return {field.path for field in train_fields if field.is_constant} | set(
        UNUSED_FIELDS
    )


def as_leaves(fields: Iterable[Field]) -> dict[str, JsonField]:
    """Return the JSON leaves in ``fields`` by column name: the path, suffixed '#2', '#3', ... on case-only collisions."""
    leaves, used_names = {}, set()
    for field in fields:
        if field.path in SCALAR_COLUMNS:
            continue
        name, suffix = field.path, 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{field.path}#{suffix}"
        used_names.add(name.casefold())
        leaves[name] = JsonField(
            field.path,
            JsonFieldType.FLAG if field.kind == "boolean" else JsonFieldType.TEXT,
        )
    return leaves


def flatten(sessions: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Flatten sessions to ``row_id`` and one column per field. Leaf fields are text unless all values are boolean."""
    columns_to_drop = set(SCALAR_COLUMNS) - {field.path for field in fields}
    return with_leaves(sessions, as_leaves(fields)).drop(
        *JSON_COLUMNS, *columns_to_drop
    )


def flatten_typed(
    sessions: DataFrame, extra_leaves: Mapping[str, JsonField]
) -> DataFrame:
    """Replace the JSON columns with all ``JSON_FIELDS``, typed and under their standard names, plus ``extra_leaves``."""
    return with_leaves(sessions, {**JSON_FIELDS, **extra_leaves}).drop(*JSON_COLUMNS)
