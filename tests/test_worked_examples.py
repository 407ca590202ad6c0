"""Check reports on a synthetic dataset of seven train sessions against hand-calculated results."""

from datetime import date
from math import log

import pytest

from tests.odd_tables import session, write_tables
from tests.support import assert_same_rows, collect_sorted_rows
from visitmill.cli import find_jobs

ALL, NONE, MILLION = "(all)", "N/A", 10**6
APRIL, MAY = date(2024, 4, 1), date(2024, 5, 1)
LOG_2 = log(2 * MILLION + 1)
LOG_6 = log(6 * MILLION + 1)


def visit(
    row_id,
    visitor_id,
    visit_id,
    visit_date,
    start_time,
    visit_number,
    channel,
    device,
    continent,
    pageviews,
    revenue,
):
    return session(
        row_id,
        full_visitor_id=visitor_id,
        session_id=visitor_id and f"{visitor_id}_{visit_id}",
        visit_id=visit_id,
        visit_date=visit_date,
        visit_start_time=start_time,
        visit_number=visit_number,
        channel_grouping=channel,
        device={"deviceCategory": device},
        geo_network={"continent": continent, "country": continent and "Isle"},
        totals={
            "pageviews": pageviews,
            "bounces": "1" if pageviews == "1" else None,
            "transactionRevenue": revenue and str(revenue * MILLION),
        },
    )


# Row 3 duplicates row 2, row 5 continues row 4's session past midnight, and visitors a and b share visit ID 11.
TABLES = {
    "train_sessions": [
        visit(1, "a", 10, 20240429, 100, 1, "Ad", "phone", "East", "1", None),
        visit(2, "a", 11, 20240430, 200_000, 4, "Mail", "phone", "East", "5", 2),
        visit(3, "a", 11, 20240430, 200_000, 4, "Mail", "phone", "East", "5", 2),
        visit(4, "b", 11, 20240430, 300_000, 1, "Ad", None, "West", "5", None),
        visit(5, "b", 11, 20240501, 300_001, 1, "Ad", None, "West", "5", 6),
        visit(6, None, 12, 20240501, 400_000, 1, None, "phone", None, "n/a", None),
        visit(7, "c", None, 20240430, None, None, "Ad", "phone", None, "1", None),
    ],
    "test_sessions": [
        visit(1, "a", 10, 20240801, 200_000, 5, "Shop", None, None, "3", 9)
    ],
    "train_report": [
        {"client_id": "1.11", "report_revenue": "$5.00"},
        {"client_id": "1.11", "report_revenue": "$5.00"},
        {"client_id": "1.10", "report_revenue": "$1,000.50"},
        {"client_id": "1.12", "report_revenue": "--"},
        {"client_id": "1.010"},
        {"client_id": "11"},
        {"client_id": None},
    ],
    "train_scores": [
        {"row_id": row_id, "prediction": score}
        for row_id, score in {
            1: 0.5,
            2: 3.0,
            5: 3.0,
            6: float("nan"),
            7: None,
            99: 8.0,
        }.items()
    ],
}


def build_hierarchy_rows(continent, country, metrics):
    geo_levels = [continent, NONE, country, NONE, NONE]
    return [
        (
            depth,
            *geo_levels[:depth],
            *[ALL] * (5 - depth),
            *metrics,
            metrics[0] / 7 if depth == 1 else 1.0,
        )
        for depth in range(1, 6)
    ]


EXPECTED = {
    "buy_score_backtest": [
        ("high", 1, 0, 0, 0, 0.0),
        ("zero", 1, 1, 1, 6 * MILLION, 1.0),
        ("unscored", 1, 0, 0, 0, 0.0),
    ],
    "visitor_profile": [
        ("a", 3, 1, date(2024, 4, 29), date(2024, 8, 1), 14, 4 * MILLION, "Ad", None),
        ("b", 2, 0, date(2024, 4, 30), MAY, 10, 6 * MILLION, "Ad", "Isle"),
        ("c", 1, 0, date(2024, 4, 30), date(2024, 4, 30), 1, 0, None, None),
    ],
    "prediction_deciles": [
        (1, 1, 1, 3.0, LOG_2, 2 * MILLION, 0.25),
        (2, 1, 1, 3.0, LOG_6, 6 * MILLION, 1.0),
        (3, 1, 0, 0.5, 0.0, 0, 1.0),
    ],
    "monthly_seasonality": [
        (APRIL, 2, 5, 3, 4 * MILLION, 15 / 14, 0.6),
        (MAY, 1, 2, 1, 6 * MILLION, 6 / 7, 1.8),
    ],
    "channel_device_conversion": [
        ("both", "Ad", "phone", 2, 2, 1.0, 0.0, 0),
        ("both", "Ad", NONE, 2, 1, 0.0, 0.5, 6 * MILLION),
        ("both", "Mail", "phone", 2, 1, 0.0, 1.0, 4 * MILLION),
        ("both", NONE, "phone", 1, 0, 0.0, 0.0, 0),
        ("channel", "Ad", ALL, 4, 3, 0.5, 0.25, 6 * MILLION),
        ("channel", "Mail", ALL, 2, 1, 0.0, 1.0, 4 * MILLION),
        ("channel", NONE, ALL, 1, 0, 0.0, 0.0, 0),
        ("device", ALL, "phone", 5, 2, 0.4, 0.4, 4 * MILLION),
        ("device", ALL, NONE, 2, 1, 0.0, 0.5, 6 * MILLION),
        ("all", ALL, ALL, 7, 3, 2 / 7, 3 / 7, 10 * MILLION),
    ],
    "geo_drilldown": [
        (0, *[ALL] * 5, 7, 3, 10 * MILLION, None),
        *build_hierarchy_rows("East", "Isle", (3, 2, 4 * MILLION)),
        *build_hierarchy_rows("West", "Isle", (2, 1, 6 * MILLION)),
        *build_hierarchy_rows(NONE, NONE, (2, 0, 0)),
    ],
    "report_match_audit": [
        ("train", 7, 6, 4, 11, 7, 2, 1, 2),
        ("test", 1, 0, 0, 1, 0, 0, 0, 0),
    ],
    "report_revenue_check": [
        (10, 1, 1, 0, 1_000_500_000, "report_only"),
        (11, 4, 2, 10 * MILLION, 10 * MILLION, "equal"),
    ],
    "fold_visitor_overlap": [
        (0, 2, 1, 1, 1, 2),
        (1, 2, 1, 2, 2, 2),
        (2, 1, 1, 1, 1, 1),
        (3, 1, 0, 0, 0, 0),
        (4, 1, 0, 1, 0, 0),
    ],
    "revenue_by_pageviews": [
        (0, 1, 0, 0.0, None, None),
        (1, 2, 0, 0.0, None, None),
        (5, 4, 3, 0.75, (2 * LOG_2 + LOG_6) / 3, LOG_2),
    ],
    "repeated_sessions": [
        ("train", "a_11", 2, 1, 1, 2, 3),
        ("train", "b_11", 2, 2, 2, 4, 5),
    ],
    "visitor_history": [
        ("train", 1, "a", 0, 0, 0, None),
        ("train", 2, "a", 1, 0, 0, 0.0),
        ("train", 3, "a", 1, 0, 0, 0.0),
        ("test", 1, "a", 1, 0, 0, 0.0),
        ("train", 4, "b", 0, 0, 0, None),
        ("train", 5, "b", 1, 0, 0, 0.0),
        ("train", 6, None, None, None, None, None),
        ("train", 7, "c", None, None, None, None),
    ],
    "channel_attribution": [
        ("Ad", 3, 10 * MILLION, 6 * MILLION, 8e6),
        ("Mail", 2, 0, 4 * MILLION, 2e6),
        (NONE, 0, 0, 0, 0.0),
    ],
    "cohort_retention": [
        (APRIL, 0, 3, 3, 1, 1.0, 4 * MILLION, 4e6 / 3),
        (APRIL, 1, 3, 1, 1, 1 / 3, 6 * MILLION, 10e6 / 3),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, tmp_path, name):
    assert_same_rows(
        collect_sorted_rows(find_jobs()[name](spark, write_tables(tmp_path, **TABLES))),
        EXPECTED[name],
    )
