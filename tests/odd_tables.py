"""Small input tables covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from visitmill.fields import JSON_FIELDS, MEASURE_COLUMNS, JsonFieldType
from visitmill.sources.tables import FOLD_SCORES, SCHEMAS

ABSENT = object()
ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}

# The last two sort differently by code point than by UTF-16 code unit.
TEXTS = [
    "a",
    "a",
    "a",
    "b",
    "A",
    "a ",
    "",
    "nan",
    "N/A",
    "true",
    "10",
    "2",
    '{"x',
    'q"\\,',
    "é",
    "é",
    "￮",
    "😀",
]
NUMBERS = [
    "0",
    "1",
    "1",
    "2",
    "5",
    "6",
    "007",
    "40",
    "9" * 15,
    "1" * 16,
    "n/a",
    "",
    "-1",
    "1.0",
    " 3",
    "3\n",
    "٣",
]
MALFORMED_JSON_VALUES = [None, "", "{}", "null", "[{}]", '"text"']
MALFORMED_JSON_VALUES += [
    '{"hits": "1", "city": "cu',
    '{"hits": "1"} x',
    "{'hits': '1'}",
]
DATES = [
    20240229,
    20240301,
    20240430,
    20240501,
    20240502,
    20231231,
    15821010,
    20230229,
    20241301,
    2024011,
    0,
    -5,
    None,
]
START_TIMES = [
    0,
    -1,
    3599,
    3600,
    1710037800,
    1710037800,
    -62135596800,
    -62135596801,
    253402300799,
    253402300800,
    None,
]
VISITORS = ["007", "7", "7 ", "", 'x,"y"', "9" * 20, None, *map(str, range(100, 130))]
AMOUNTS = [
    "$0.00",
    "$0.04",
    "$1,234.50",
    "$,.05",
    "1.00",
    "$1.5",
    "$1.50\n",
    "--",
    "nan",
    None,
]
SCORES = [0.0, 0.0, -0.0, 0.5, 0.5, 2.0, 7.25, -1.5, 12.0]
INVALID_SCORES = [None, float("nan"), float("inf"), float("-inf")]


def session(row_id: int, **columns) -> dict:
    """Build a raw session row from valid defaults and column overrides. Dict values are serialised as JSON."""
    row = {
        "row_id": row_id,
        "channel_grouping": "Search",
        "visit_date": 20240301,
        "device": {},
        "full_visitor_id": "007",
        "geo_network": {},
        "session_id": f"007_{row_id}",
        "totals": {},
        "traffic_source": {},
        "visit_id": row_id,
        "visit_number": 1,
        "visit_start_time": 1709251200,
    } | columns
    return {
        name: json.dumps(value) if isinstance(value, dict) else value
        for name, value in row.items()
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def _generate_json_columns(rng: random.Random, split: str) -> dict:
    columns = {"device": {}, "geo_network": {}, "totals": {}, "traffic_source": {}}
    values_by_type = {
        JsonFieldType.TEXT: [*TEXTS, True, {"inner": "x"}, None, ABSENT],
        JsonFieldType.NUMBER: [*NUMBERS, False, None, ABSENT, ABSENT],
        JsonFieldType.FLAG: [True, False, None, ABSENT],
    }
    for field in JSON_FIELDS.values():
        if (value := rng.choice(values_by_type[field.kind])) is not ABSENT:
            parent = columns[field.cell]
            for key in field.keys[:-1]:
                parent = parent.setdefault(key, {})
            parent[field.keys[-1]] = value

    columns["device"] |= {
        "alwaysNull": None,
        "fixedInTrain": "same" if split == "train" else rng.choice(TEXTS),
    }
    columns["device"][f"only_{split}"] = "same"
    columns["geo_network"]["fixedUnlessBroken"] = "same"
    if rng.random() < 0.1:
        columns["traffic_source"]["adwordsClickInfo"] = rng.choice(
            [None, "text", {}, False]
        )
        columns["traffic_source"]["campaignCode"] = "code"
    if rng.random() < 0.05:
        columns["device"] |= {
            "Browser": "upper",
            "": "empty",
            '`it\'s` "${env:HOME}" \\': split == "train" or "text",
        }
        columns["device"]["a"] = {
            "b": {"c": {"d": {"deep": rng.choice([True, False])}}, "empty": {}}
        }
    # Never corrupt the device column, so that some fields stay constant.
    for column in ("geo_network", "totals", "traffic_source"):
        if rng.random() < 0.08:
            columns[column] = rng.choice(MALFORMED_JSON_VALUES)
    return columns


def _sessions(rng: random.Random, split: str, n_rows: int) -> list[dict]:
    rows = []
    for row_id in rng.sample([*range(-20, 3 * n_rows), 2**62, -(2**62)], n_rows):
        if rows and rng.random() < 0.15:
            overrides = rng.choice(
                [{}, {}, {"visit_date": rng.choice(DATES)}, {"channel_grouping": None}]
            )
            rows.append(rng.choice(rows) | {"row_id": row_id} | overrides)
            continue
        columns = {
            "channel_grouping": rng.choice([*TEXTS[:9], None]),
            "visit_date": rng.choice(
                DATES[3:] + [20240615] if split == "late" else DATES
            ),
            "full_visitor_id": (
                "kiosk" if rng.random() < 1 / 3 else rng.choice(VISITORS)
            ),
            "session_id": rng.choice(
                [None, "", *(f"s{number}" for number in range(25))]
            ),
            "visit_id": rng.choice(
                [7, 7, None, -3, rng.randrange(60), rng.randrange(60)]
            ),
            "visit_number": rng.choice([1, 1, 2, 3, 9, 0, -1, None]),
            "visit_start_time": rng.choice(START_TIMES),
        }
        rows.append(session(row_id, **columns, **_generate_json_columns(rng, split)))
    return rows


def _report(rng: random.Random) -> list[dict]:
    client_ids = [
        "1.7",
        "2.7",
        ".7",
        "1.-3",
        "1.07",
        "1.7 ",
        "1.+7",
        "1.2.3",
        "1.",
        "7",
        "",
        None,
        "1." + "9" * 30,
    ]
    client_ids += [f"5.{rng.randrange(80)}" for _ in range(30)]
    rows = [
        {"client_id": client_id}
        | {
            measure: rng.choice(
                AMOUNTS if measure == "report_revenue" else [*TEXTS, None]
            )
            for measure in MEASURE_COLUMNS
        }
        for client_id in client_ids
    ]
    return rows + rows[:2]


def generate_edge_case_tables(seed: int = 3) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    train = _sessions(rng, "train", 303)
    test = _sessions(rng, "test", 120)

    def sample_score() -> float | None:
        return rng.choice(INVALID_SCORES if rng.random() < 0.08 else SCORES)

    return {
        "train_sessions": train,
        "test_sessions": test,
        "late_sessions": _sessions(rng, "late", 60),
        "train_report": _report(rng),
        "test_report": _report(rng),
        "train_scores": [
            {"row_id": row["row_id"], "prediction": sample_score()}
            for row in [*train[20:], session(10**6)]
        ],
        "test_scores": [
            {"row_id": row["row_id"], "full_visitor_id": row["full_visitor_id"]}
            | {f: sample_score() for f in FOLD_SCORES}
            for row in [*test[10:], session(10**6)]
        ],
    }


def generate_shop_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate sessions where high pageviews predict purchases, reports that leak most of them, and edge-case rows."""
    rng = random.Random(seed)
    tables = {}
    for split, n_rows in (("train", 1500), ("test", 400)):
        sessions, report = [], []
        for row_id in range(1000, 1000 + 2 * n_rows, 2):
            pageviews = rng.choice([1, 1, 2, 3, 4, 6, 7, 9, 12, 20, 35])
            totals = {
                "pageviews": str(pageviews),
                "hits": str(pageviews * rng.choice([1, 2])),
            }
            has_purchase = rng.random() < (0.85 if pageviews >= 12 else 0.01)
            if has_purchase and split == "train":
                totals["transactionRevenue"] = str(rng.randrange(10, 90) * 10**6)
            columns = {
                "full_visitor_id": (
                    "kiosk" if rng.random() < 1 / 3 else f"{rng.randrange(600):05}"
                ),
                "visit_number": rng.randrange(1, 6),
                "device": {
                    "browser": rng.choice(["a", "b", f"only in {split}"]),
                    "isMobile": rng.random() < 0.3,
                },
            }
            sessions.append(session(row_id, totals=totals, **columns))
            measures = dict.fromkeys(MEASURE_COLUMNS, "0") | {
                "report_revenue": "$9.00" if has_purchase else "$0.00"
            }
            report += [{"client_id": f"1.{row_id}", **measures}] * rng.choice(
                [0, 1, 1, 1, 2]
            )
        tables[f"{split}_sessions"] = sessions + _sessions(rng, split, 30)
        tables[f"{split}_report"] = report + _report(rng)[3:20]
    return tables
