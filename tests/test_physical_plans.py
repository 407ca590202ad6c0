"""Test physical plan properties that matter at scale but go unnoticed on small tables."""

import re
from types import SimpleNamespace

import pytest

from tests.support import get_executed_plan
from visitmill.models.training_set import feature_array
from visitmill.plans import cleaning, evaluation, exploration, visitors
from visitmill.runtime import get_shared_folder


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1000)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_executed_plan(visitors.top_buyers(spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) <= {
        "row_id",
        "full_visitor_id",
        "totals",
        "visit_number",
    }
    assert "PushedFilters: [IsNotNull(full_visitor_id)]" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_max" in plan


def test_filter_on_json_fields_does_not_repeat_parsing(spark, sample_dir):
    plan = get_executed_plan(cleaning.drop_null_rows(spark, sample_dir))
    assert plan.count("from_json(StructField(elements") == 1


@pytest.mark.parametrize(
    "job", [exploration.top_categories, visitors.top_buyers_by_country]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(job(spark, sample_dir))
    )


def test_folds_are_assigned_without_a_shuffle(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        evaluation.kfold_assign(spark, sample_dir)
    )


def test_all_columns_are_encoded_from_one_broadcast(spark, sample_dir):
    plan = get_executed_plan(cleaning.label_encode(spark, sample_dir))
    assert len(re.findall(r"- BroadcastExchange", plan)) == 1
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_feature_arrays_use_whole_stage_codegen(spark):
    df = spark.range(2).selectExpr("id", "nullif(id, 1) AS gappy")
    arrays_df = df.select(feature_array(["id", "gappy"]), feature_array([]))
    assert [tuple(row) for row in arrays_df.collect()] == [
        ([0.0, 0.0], []),
        ([1.0, -1.0], []),
    ]
    assert [dtype for _, dtype in arrays_df.dtypes] == ["array<double>"] * 2
    assert get_executed_plan(arrays_df).startswith("*(1) Project")
