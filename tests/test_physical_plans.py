"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from tillbook.days import DayRange
from tillbook.jobs import facts, kpis
from tillbook.jobs.run import Run
from tillbook.operators.sales import aggregate_daily_sales_and_customers
from tillbook.plans import all_queries
from tillbook.session import materialize
from tillbook.sources.responses import ENDPOINTS, extract_records, explode_documents


@pytest.fixture
def plan_of(set_conf, capsys):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_sales_and_customers_use_single_column_pruned_scan(awkward, plan_of):
    plan = plan_of(aggregate_daily_sales_and_customers(awkward.orders()))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert "customer:struct<id:bigint>" in read_schema
    assert not re.search(
        r"\b(landing_site|line_items|shipping_address|email):", read_schema
    )


def test_orders_are_partially_deduplicated_before_shuffle(awkward, plan_of):
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit .* Partial",
        plan_of(awkward.orders()),
    )


def test_date_range_filter_is_pushed_down_to_wide_scan(awkward, plan_of):
    plan = plan_of(awkward.orders(DayRange.parse("2025-09-10")))
    [wide_scan] = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "landing_site" in line
    ]
    assert (
        "GreaterThanOrEqual(created_at,2025-09-08), LessThan(created_at,2025-09-13)"
        in wide_scan
    )


@pytest.mark.parametrize("endpoint", ENDPOINTS.values(), ids=list(ENDPOINTS))
def test_response_body_is_parsed_once(awkward, plan_of, endpoint):
    valid_df = endpoint.kind.usable(
        extract_records(explode_documents(awkward.table("saved_responses"), endpoint))
    )
    assert plan_of(valid_df).count("parseJson") == 1


def test_facts_avoid_python_udfs_nested_loop_joins_and_forced_broadcasts(
    awkward, plan_of
):
    run = Run.backfill(awkward.spark, awkward.folder)
    for table in (
        facts.ORDER_FACTS,
        facts.SESSION_FACTS,
        facts.FULFILMENT_FACTS,
        facts.PAYOUT_FACTS,
    ):
        assert not re.search(
            "Python|Cartesian|Broadcast|SinglePartition",
            plan_of(table.without_pages(run)),
        )
    assert not re.search(
        "Python|Cartesian|NestedLoop",
        plan_of(kpis.build_accepted_kpis(run, kpis.build_validated_days(run))),
    )


@pytest.mark.parametrize(
    "table", [facts.ORDER_FACTS, facts.FULFILMENT_FACTS], ids=["orders", "print orders"]
)
def test_facts_validate_source_records_once(awkward, plan_of, monkeypatch, table):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr("tillbook.jobs.run.materialize", capture_plan_and_materialize)
    facts_df = table.build(Run.backfill(awkward.spark, awkward.folder))
    assert (
        "".join([*plans, plan_of(facts_df)]).count(f"{table.source.table}.parquet") == 1
    )


@pytest.mark.parametrize(
    "name", ["channel_attribution", "customer_identity", "fulfilment_margins"]
)
def test_row_level_queries_shuffle_only_to_deduplicate(awkward, plan_of, name):
    assert (
        plan_of(all_queries()[name](awkward.spark, awkward.folder)).count("Exchange")
        == 1
    )
