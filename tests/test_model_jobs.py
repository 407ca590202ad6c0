"""Test the modelling and explanation jobs on synthetic shop data where long sessions lead to purchases."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import session, generate_shop_tables, write_tables
from tests.support import collect_sorted_rows, run_sql
from visitmill.models.boosting import RevenueModel
from visitmill.models.settings import BoostingSettings
from visitmill.plans import modelling
from visitmill.statements import load_statements

SMALL_SETTINGS = BoostingSettings(round_limit=2, max_leaves=8)
# For the jobs that fit dozens of models.
TINY_SETTINGS = BoostingSettings(round_limit=1, max_leaves=8, feature_share=1.0)


@pytest.fixture(scope="module")
def features(shop_dir):
    columns, rows = run_sql(shop_dir, load_statements()["feature_table"])
    return pd.DataFrame(rows, columns=columns).sort_values("row_id")


@pytest.fixture(scope="module")
def train(features):
    return features[features.split == "train"]


@pytest.fixture(scope="module")
def unlabelled(features):
    return features[features.split == "test"]


@pytest.fixture(scope="module")
def plain_errors(spark, shop_dir):
    """Return the mean training and validation RMSE from a baseline cross-validation run."""
    return (
        modelling.cross_validate(spark, shop_dir, TINY_SETTINGS)
        .selectExpr("avg(train_rmse)", "avg(valid_rmse)")
        .first()
    )


@pytest.fixture(scope="module")
def model_dir(spark, shop_dir, tmp_path_factory):
    return modelling.fit_and_save_model(
        spark, shop_dir, str(tmp_path_factory.mktemp("model")), SMALL_SETTINGS
    )


@pytest.fixture
def no_fitting(model_dir, monkeypatch):
    monkeypatch.delattr("visitmill.models.boosting.grow_step")


@pytest.mark.usefixtures("no_fitting")
def test_unseen_category_that_sorts_first_does_not_change_saved_model_predictions(
    spark, shop_dir, model_dir, tmp_path
):
    tables = generate_shop_tables()
    tables["test_sessions"].append(session(10**7, device={"browser": "!"}))
    tables["test_report"].append({"client_id": "1.x", "report_revenue": "!"})
    scored_df = modelling.gbt_predict(
        spark, write_tables(tmp_path, **tables), model_dir=model_dir
    )
    expected_df = RevenueModel.load(spark, f"{model_dir}/model").score(
        modelling.build_features(spark, shop_dir).test
    )
    assert collect_sorted_rows(
        scored_df.where(scored_df.row_id != 10**7)
    ) == collect_sorted_rows(expected_df.select(*scored_df.columns))


def test_forward_validation_trains_only_on_earlier_months(spark, tmp_path):
    def run_validation(name, last_revenue):
        revenues = {20240315: last_revenue, 20240101: "9", 20231231: "9", 20240230: "9"}
        sessions = [
            session(
                100 * i + n,
                visit_date=day,
                totals={"hits": str(n % 2), "transactionRevenue": revenue * (n % 2)},
            )
            for i, (day, revenue) in enumerate(revenues.items())
            for n in range(60 + 10 * i)
        ]
        data_dir = write_tables(tmp_path / name, train_sessions=sessions)
        return sorted(
            modelling.forward_validate(spark, data_dir, TINY_SETTINGS).collect()
        )

    (january, march), (spike_january, spike_march) = run_validation(
        "steady", "9"
    ), run_validation("boom", "999")
    assert (january[:3], march[:3]) == (
        (date(2024, 1, 1), 80, 70),
        (date(2024, 3, 1), 150, 60),
    )
    assert (march.valid_rmse, march.baseline_rmse) == pytest.approx((0, np.log(10) / 2))
    assert january == spike_january
    assert spike_march.valid_rmse > 1


def test_value_forecast_identifies_repeat_buyers_without_data_leakage(spark, tmp_path):
    rng = random.Random(4)
    cutoff_date = date(2024, 5, 1)
    sessions = [
        session(
            row_id,
            full_visitor_id=str(visitor := rng.randrange(150)),
            visit_date=int(
                f"{cutoff_date + timedelta(rng.randrange(-270, 100)):%Y%m%d}"
            ),
            totals={
                "transactionRevenue": (
                    "5000000"
                    if rng.random() < (0.5 if visitor < 30 else 0.01)
                    else None
                )
            },
        )
        for row_id in range(1500)
    ]

    def run_forecast(name, rows):
        forecast_df = modelling.visitor_value_forecast(
            spark, write_tables(tmp_path / name, train_sessions=rows)
        )
        return forecast_df.toPandas().set_index("full_visitor_id").sort_index()

    past_sessions = [row for row in sessions if row["visit_date"] < 20240501]
    full_pdf = run_forecast("whole", sessions)
    past_only_pdf = run_forecast("past", past_sessions)
    assert list(full_pdf.predicted_log_revenue) == pytest.approx(
        list(past_only_pdf.predicted_log_revenue)
    )
    assert full_pdf.n_past_sessions.sum() == len(past_sessions)
    horizon_purchases = [
        row
        for row in sessions
        if 20240501 <= row["visit_date"] <= 20240731 and "5" in row["totals"]
    ]
    assert np.expm1(full_pdf.actual_log_revenue).sum() == pytest.approx(
        5e6 * len(horizon_purchases)
    )
    predictions = full_pdf.predicted_log_revenue.to_numpy()
    is_buyer = full_pdf.actual_log_revenue > 0
    assert (predictions[is_buyer, None] > predictions[~is_buyer]).mean() > 0.75
    assert run_forecast("nothing", []).empty


def test_tuning_saves_best_candidate(spark, shop_dir, tmp_path):
    candidates = modelling.model_tuning(
        spark, shop_dir, str(tmp_path), TINY_SETTINGS
    ).collect()
    (best,) = (row for row in candidates if row.is_best)
    saved = BoostingSettings(
        **json.loads((tmp_path / "best_settings.json").read_text())
    )
    assert len({row[1:4] for row in candidates}) == 4
    assert best == min(candidates, key=lambda row: (row.valid_rmse, row.candidate))
    assert (saved.learning_rate, saved.max_leaves, saved.min_leaf_rows) == best[1:4]
