"""Extract typed columns from raw sessions."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from visitmill.fields import JSON_FIELDS, NOT_AVAILABLE, JsonFieldType, JsonField
from visitmill.functions import json_cells
from visitmill.functions.calendar import (
    parse_compact_date,
    extract_date_parts,
    epoch_to_utc_timestamp,
)
from visitmill.functions.measures import coalesce_zero
from visitmill.functions.text import to_sql_literal, to_number, to_text


def with_fields(
    sessions: DataFrame, *columns: str, numbers_as_text: bool = False
) -> DataFrame:
    """Add the requested ``JSON_FIELDS`` columns, plus ``day`` if requested. Names of existing columns are ignored."""
    leaves = {
        column: JSON_FIELDS[column] for column in columns if column in JSON_FIELDS
    }
    if numbers_as_text:
        leaves |= {
            column: replace(leaf, kind=JsonFieldType.TEXT)
            for column, leaf in leaves.items()
            if leaf.kind is JsonFieldType.NUMBER
        }
    if "day" in columns:
        sessions = sessions.withColumn("day", parse_compact_date("visit_date"))
    return with_leaves(sessions, leaves)


def select_fields(
    sessions: DataFrame, *columns: str, numbers_as_text: bool = False
) -> DataFrame:
    """Select the requested scalar columns, ``JSON_FIELDS`` columns and ``day``, in the order given."""
    return with_fields(sessions, *columns, numbers_as_text=numbers_as_text).selectExpr(
        *columns
    )


def with_leaves(sessions: DataFrame, leaves: Mapping[str, JsonField]) -> DataFrame:
    """Add a column per JSON leaf field. Flags become booleans and numbers integers; missing or invalid values are null.

    Only the JSON columns containing these fields are read, each is parsed once, and other keys are skipped.
    """
    groups = _group_leaves_for_parsing(leaves)
    if not groups:
        return sessions
    parse_exprs, content_exprs, value_exprs = [], {}, {}
    for index, group in enumerate(groups):
        name, json_column = f"_parsed{index}", next(iter(group.values())).cell
        parse_exprs.append(
            f"{json_cells.parse_json_fields(json_column, [leaf.keys for leaf in group.values()])} AS {name}"
        )
        content_exprs[name] = expr(json_cells.content(name, json_column))
        value_exprs |= {
            column: _leaf_value(name, leaf) for column, leaf in group.items()
        }
    # Parsing inside a single-row generator stops Catalyst from duplicating the parse in every filter on a leaf field.
    # Filters on scalar columns are still pushed down to the scan.
    return (
        sessions.selectExpr("*", f"inline(array(struct({', '.join(parse_exprs)})))")
        .withColumns(content_exprs)
        .withColumns({column: value_exprs[column] for column in leaves})
        .drop(*content_exprs)
    )


def _group_leaves_for_parsing(
    leaves: Mapping[str, JsonField],
) -> list[dict[str, JsonField]]:
    """Group leaf fields that can share a struct schema: one group per JSON column, unless its keys conflict."""
    groups: list[dict[str, JsonField]] = []
    for column, leaf in leaves.items():
        compatible_group = next(
            (
                group
                for group in groups
                if all(_are_schema_compatible(leaf, other) for other in group.values())
            ),
            None,
        )
        if compatible_group is None:
            groups.append({column: leaf})
        else:
            compatible_group[column] = leaf
    return groups


def _are_schema_compatible(left: JsonField, right: JsonField) -> bool:
    """Check that two fields share a JSON column, with no keys differing only in case or used as both value and object."""
    first_diff = next(((a, b) for a, b in zip(left.keys, right.keys) if a != b), None)
    return (
        left.cell == right.cell
        and first_diff is not None
        and first_diff[0].casefold() != first_diff[1].casefold()
    )


def _leaf_value(parsed_column: str, leaf: JsonField) -> Column:
    keys = [to_sql_literal(key) for key in leaf.keys]
    value_sql = parsed_column + "".join(f"[{key}]" for key in keys)
    if leaf.kind is JsonFieldType.FLAG:
        return expr(
            f"CASE {value_sql} WHEN 'true' THEN true WHEN 'false' THEN false END"
        )
    if leaf.kind is JsonFieldType.NUMBER:
        return to_number(expr(value_sql))
    return expr(
        json_cells.json_value_to_string(
            value_sql, json_cells.infer_json_type(value_sql, leaf.cell, keys)
        )
    )


def with_time_features(sessions: DataFrame) -> DataFrame:
    """Add the shop's local ``day`` and the UTC ``start_time``, each followed by its year, month, day and weekday."""
    return (
        sessions.withColumn("day", parse_compact_date("visit_date"))
        .withColumns(extract_date_parts(col("day"), "visit"))
        .withColumn("start_time", epoch_to_utc_timestamp(col("visit_start_time")))
        .withColumns(extract_date_parts(col("start_time").cast("date"), "start"))
    )


def with_defaults(
    df: DataFrame, texts: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with 'N/A' in ``texts`` columns (casting booleans to string first) and 0 in ``numbers`` columns."""
    dtypes = dict(df.dtypes)
    placeholder = lit(NOT_AVAILABLE)
    return df.withColumns(
        {
            column: coalesce(to_text(column, dtypes[column]), placeholder)
            for column in texts
        }
        | {column: coalesce_zero(column) for column in numbers}
    )
