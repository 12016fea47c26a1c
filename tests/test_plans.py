"""Plan shape checks: the properties that keep the jobs cheap on very large tables."""

import os
import re

import pytest

from recurra.operators import engagement, health, profiles, revenue
from recurra.sources import quality
from recurra.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return [m for m in re.findall(r"FileScan parquet [^\n]*", plan) if f"/{table}.parquet" in m]


def test_account_plan_reads_the_usage_log_once_with_pruned_columns(tables):
    plan = plan_of(health.account_features(tables))
    found = scans(plan, "product_events")
    assert len(found) == 1
    assert "ReadSchema: struct<user_id:bigint,company_id:bigint,timestamp:timestamp,feature_name:string>" in found[0]


def test_health_card_page_pushes_its_ids_into_the_scans(tables):
    plan = plan_of(profiles.health_cards(tables, page=2, page_size=10))
    found = scans(plan, "product_events")
    assert len(found) == 1
    pushed = found[0].split("PushedFilters: ")[1]
    assert "In(company_id" in pushed and "timestamp" in pushed, pushed


def test_metric_plans_stay_in_the_jvm(tables):
    frames = [
        revenue.executive_overview(tables.companies, tables.subscriptions, tables.subscription_events, tables.marketing_spend),
        engagement.engagement_trend(tables.product_events),
        engagement.cohort_retention(tables.users, tables.product_events),
        health.account_features(tables),
        quality.constraint_violations(tables),
    ]
    for df in frames:
        plan = plan_of(df)
        assert "PythonEval" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_time_filters_reach_the_usage_scan(tables):
    plan = plan_of(engagement.engagement_trend(tables.product_events))
    found = scans(plan, "product_events")
    assert len(found) == 1 and "GreaterThanOrEqual(timestamp" in found[0]
    assert "ReadSchema: struct<user_id:bigint,timestamp:timestamp>" in found[0]


def test_rule_checks_read_the_usage_log_at_most_twice(tables):
    df = quality.constraint_violations(tables)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert len(scans(final, "product_events")) <= 2
