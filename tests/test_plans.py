"""Test that every plan expressible in SQL exactly matches its reference query, including on edge-case rows."""

import importlib
import importlib.util

import pytest

from meterworks import plans
from tests.compare import assert_matches_sql


def get_reference_sql(plan) -> str | None:
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


PLANS = plans.catalogue()
PLANS_WITH_SQL = sorted(name for name, plan in PLANS.items() if get_reference_sql(plan))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, odd_data, name):
    assert_matches_sql(
        PLANS[name](spark, odd_data), get_reference_sql(PLANS[name]), odd_data
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_high_readings",
        "export_restatements",
        "meter_baseload",
        "peer_usage_rank",
        "revision_history",
        "usage_spikes",
    ],
)
def test_plan_matches_reference_sql_with_skewed_groups(
    spark, odd_data, tiny_group_limit, name
):
    assert_matches_sql(
        PLANS[name](spark, odd_data), get_reference_sql(PLANS[name]), odd_data
    )


def test_only_known_plans_lack_reference_sql():
    """Plans without reference SQL are checked against brute-force results or held-out data in other test modules."""
    model_plans = {
        name for name, plan in PLANS.items() if plan.__module__.endswith(".models")
    }
    assert set(PLANS) - set(PLANS_WITH_SQL) - model_plans == {
        "approx_daily_percentiles",
        "approx_reporting_meters",
        "ingest_household_csv",
        "load_research_sample",
        "normalize_columns",
        "purge_stored_downloads",
        "scan_raw_csv",
    }
