"""Test JSON column parsing against Python's strict parser, using synthetic, deliberately malformed input."""

import json
import random

import pytest
from pyspark.sql.functions import expr, format_string

from tests.odd_tables import session, write_tables
from tests.support import assert_same_rows, count_shuffle_records, fetch_sql_rows
from visitmill.fields import SCALAR_COLUMNS
from visitmill.functions.json_cells import is_json_object
from visitmill.operators import flatten
from visitmill.operators.extract import with_fields
from visitmill.plans.profiling import json_flatten
from visitmill.runtime import create_summary_df

VALUES = [
    None,
    True,
    False,
    "true",
    "x",
    "",
    "{a",
    "{}",
    'é"\\',
    {},
    {"page": "2", "z": {"q": None}},
    {"page": {}},
]


def generate_malformed_json(n_cells):
    rng = random.Random(1)
    for _ in range(n_cells):
        keys = rng.sample(
            ["keyword", "source", "adwordsClickInfo", "other"], rng.randint(0, 4)
        )
        cell = json.dumps({key: rng.choice(VALUES) for key in keys})
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randint(0, len(cell))
            cell = cell[:pos] + rng.choice(
                ["", cell[pos + 1 :], *(char + cell[pos:] for char in '{}[],:"\\x\t')]
            )
        yield cell


def strictly_read(cell):
    def leaf_to_string(value):
        return None if value is None or isinstance(value, dict) else str(value)

    try:
        parsed = json.loads(cell)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return cell, None, None, False
    click = parsed.get("adwordsClickInfo")
    return (
        cell,
        leaf_to_string(parsed.get("keyword")),
        leaf_to_string(click.get("page")) if isinstance(click, dict) else None,
        True,
    )


def test_fields_are_extracted_only_from_valid_json_objects(spark):
    cells = [
        *generate_malformed_json(20_000),
        "null",
        "[{}]",
        "{},{}",
        ' {"keyword": "x"} ',
        '{"keyword": "x", "source": {,}}',
    ]
    df = create_summary_df(spark, [(cell,) for cell in cells], "traffic_source string")
    parsed_df = with_fields(df, "keyword", "page").withColumn(
        "is_object", expr(is_json_object("traffic_source"))
    )
    assert_same_rows(map(tuple, parsed_df.collect()), map(strictly_read, cells))


def test_json_flatten_preserves_all_leaf_values(spark, odd_dir, tmp_path):
    json_flatten(spark, odd_dir, str(tmp_path))
    for split in ("train", "test"):
        flat_df = spark.read.parquet(f"{tmp_path}/flat_{split}")
        leaves = [
            (row.row_id, column.removesuffix("#2"), str(value))
            for row in flat_df.collect()
            for column, value in row.asDict().items()
            if "." in column and value is not None
        ]
        query = f"SELECT row_id, field, text FROM leaves WHERE split = '{split}' AND text IS NOT NULL"
        assert_same_rows(leaves, fetch_sql_rows(odd_dir, query))
        assert set(SCALAR_COLUMNS) < set(flat_df.columns)
        assert dict(flat_df.dtypes)["device.isMobile"] == "boolean"


def test_json_flatten_raises_when_dynamic_keys_exceed_column_limit(
    spark, tmp_path, configure
):
    sessions = [session(n, device={f"id{n}": "x"}) for n in range(40)]
    data_dir = write_tables(tmp_path, train_sessions=sessions, test_sessions=sessions)
    configure(flatten.FLAT_COLUMNS_SETTING, 39 + len(SCALAR_COLUMNS))
    with pytest.raises(ValueError, match="too many"):
        json_flatten(spark, data_dir, f"{tmp_path}/out")
    configure(flatten.FLAT_COLUMNS_SETTING, 40 + len(SCALAR_COLUMNS))
    assert json_flatten(spark, data_dir, f"{tmp_path}/out").count() == 80


def test_schema_discovery_shuffle_size_is_independent_of_row_count(spark):
    cell = format_string(
        '{"source": "s%d", "adwordsClickInfo": {"gclId": "click %d"}}', "id", "id"
    )

    def measure_shuffle(n_rows):
        cells_df = spark.range(n_rows, numPartitions=2).withColumn("object", cell)
        objects_df = cells_df.selectExpr(
            "'train' AS split", "'traffic_source' AS field", "object", "1L AS n_values"
        )
        return count_shuffle_records(flatten.summarise_members(objects_df))

    assert measure_shuffle(50) == measure_shuffle(5_000) == 2 * 2


@pytest.mark.parametrize(
    ("held_bytes", "n_opened"),
    [(1 << 20, 1 + 5), (1, 1 + 3 * 5)],
    ids=["at once", "by batch"],
)
def test_json_is_deduplicated_before_parsing_and_counts_are_preserved(
    spark, configure, monkeypatch, held_bytes, n_opened
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    parse_counts = []
    summarise = flatten.summarise_members
    monkeypatch.setattr(flatten, "HELD_CELL_BYTES", held_bytes)
    monkeypatch.setattr(
        flatten,
        "summarise_members",
        lambda df: parse_counts.append(df.count()) or summarise(df),
    )
    sessions_df = spark.range(300, numPartitions=1).selectExpr(
        "'train' AS split",
        "'{}' AS device",
        "CAST(NULL AS string) AS geo_network",
        "to_json(struct(string(id % 3) AS hits)) AS totals",
        "'{broken' AS traffic_source",
    )
    assert flatten.profile_leaves(sessions_df).collect() == [
        ("train", "totals.hits", "text", 300, "0", "2")
    ]
    assert parse_counts == [n_opened]
