"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from tallymill.core.settings import overridden
from tallymill.plans.profiles.analysis import flatten_profiles
from tallymill.registry import all_queries
from tallymill.sources.datasets import read_table
from tests.support.spark import LOW_THRESHOLDS, get_query_plan

QUERIES = all_queries()


@pytest.fixture
def plan(spark, sample_folder):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_query_plan(QUERIES[name](spark, sample_folder))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("map_values", 0),
        ("inline_lookup_join", 0),
        ("sales_revenue_check", 0),
        ("sort_ascending", 0),
        ("sales_window_report", 1),
        ("expanding_mean", 1),
        ("calendar_three_day_mean", 1),
        ("sales_calendar_fill", 1),
        ("price_changes", 1),
        ("join_match_audit", 1),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert len(re.findall(r"- Exchange ", plan_text)) == shuffles
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("store_running_totals", "EqualTo(store_code,B1)"),
        ("series_drilldown", "EqualTo(product_code,95955)"),
        ("latest_rows", "EqualTo(location,United States)"),
        ("profile_city_summary", "IsNotNull(id)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan(name))[1]


@pytest.mark.parametrize(
    "name, unread",
    [("sales_spikes", "price"), ("case_trend", "district"), ("people_names", "age")],
)
def test_unused_columns_are_pruned(plan, name, unread):
    assert f"{unread}:" not in re.search(r"ReadSchema: (.*)", plan(name))[1]


def test_monthly_sums_are_not_shuffled_by_product(plan):
    plan_text = plan("sales_monthly_report")
    grouping_keys = re.findall(r"keys=\[(.*?)\], functions=\[partial_sum", plan_text)
    assert grouping_keys and not any("product_code" in keys for keys in grouping_keys)


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("latest_rows")
    assert "TakeOrderedAndProject" in plan("top_groups")
    assert re.search(r"WindowGroupLimit .* Partial", plan("latest_rows_per_location"))


@pytest.mark.parametrize("name", ["variant_fields", "profile_path_census"])
def test_documents_are_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(") == 1 and not re.search(
        "Python|Arrow", plan_text
    )


def test_flatten_does_not_reparse_documents(spark, sample_folder):
    plan_text = get_query_plan(
        flatten_profiles(read_table(spark, sample_folder, "profile_docs"))
    )
    assert not re.search("from_json|Python|Arrow", plan_text)


@pytest.mark.parametrize("name", ["people_jobs_report", "profile_jobs_join"])
def test_joins_are_salted_only_for_hot_keys(spark, plan, awkward_folder, name):
    assert "_salt" not in plan(name)
    with overridden(spark, LOW_THRESHOLDS):
        assert "_right_salt" in get_query_plan(QUERIES[name](spark, awkward_folder))
