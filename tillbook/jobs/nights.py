"""Point-in-time replay of nightly runs into the six tables, where each run sees only the data fetched by then.

A backfill uses the latest data. This job reproduces what production stores instead: late-arriving orders are
never loaded, and labels are never corrected. All run dates are computed together, at the cost of one backfill.
It reads the raw tables only, not ingested responses.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit

from tillbook.days import DayRange
from tillbook.jobs import kpis
from tillbook.jobs.facts import (
    FULFILMENT_FACTS,
    ORDER_FACTS,
    PAYOUT_FACTS,
    SESSION_FACTS,
    FactSpec,
    read_selected_orders,
)
from tillbook.jobs.run import Run
from tillbook.operators import hindsight
from tillbook.operators.calendar import fill_missing_dates, broadcast_join_daily
from tillbook.operators.copies import first_per_key
from tillbook.operators.customers import customer_type
from tillbook.operators.kpis import with_ads_and_costs
from tillbook.operators.orders import order_facts
from tillbook.operators.payouts import payout_facts
from tillbook.operators.sales import aggregate_sales_by_day, with_validation_status
from tillbook.operators.selection import RowSelection, with_row_address
from tillbook.operators.sessions import deduplicate_orders_by_session
from tillbook.operators.skew import join_dimension
from tillbook.session import run_concurrently, materialize
from tillbook.sinks import layout
from tillbook.sources.ads import daily_ad_metrics
from tillbook.sources.rates import parse_quotes
from tillbook.sources.raw import RawData
from tillbook.sources.records import ORDERS, PAYOUTS, PRINT_ORDERS, PRODUCTS, RecordKind


def order_span(raw: RawData) -> DayRange | None:
    """Return the date range spanned by the current orders, or None if there are none."""
    first, last = (
        raw.orders().agg(F.min("business_date"), F.max("business_date")).first()
    )
    return DayRange(first, last) if first else None


def replay_nightly_runs(run: Run) -> None:
    """Insert the rows the nightly runs in the date range would have loaded. Idempotent; replay ranges in order."""
    if not run.days.bounded:
        raise ValueError("Name the first and the last night.")
    intervals = (
        _build_narrow_validity_intervals(run, ORDERS),
        _build_narrow_validity_intervals(run, PRINT_ORDERS),
        _build_validity_intervals(run, PAYOUTS),
    )
    materialize_tasks = (partial(materialize, df) for df in intervals)
    order_intervals, print_order_intervals, payout_intervals = run_concurrently(
        run.spark, *materialize_tasks
    )
    orders, print_orders, payouts = (
        hindsight.current_as_of_business_date(df).filter(
            run.days.covers("business_date")
        )
        for df in (
            order_intervals,
            run.shop.only(print_order_intervals),
            payout_intervals,
        )
    )
    first_orders = materialize(
        hindsight.first_orders_as_of_run(orders, order_intervals)
    )

    new_orders, new_print_orders, new_payouts = (
        first_per_key(df, [kind.key], ["business_date"])
        for df, kind in (
            (orders, ORDERS),
            (print_orders, PRINT_ORDERS),
            (payouts, PAYOUTS),
        )
    )
    new_sessions = deduplicate_orders_by_session(
        orders, run.shop_domain, keep_lowest=["business_date", "order_id"]
    )
    source_records = {
        ORDER_FACTS: orders,
        SESSION_FACTS: orders,
        FULFILMENT_FACTS: print_orders,
        PAYOUT_FACTS: payouts,
    }
    load_args = {
        ORDER_FACTS: (
            new_orders,
            partial(_build_order_facts, run, orders, first_orders),
        ),
        SESSION_FACTS: (new_sessions, partial(SESSION_FACTS.build_chosen, run)),
        FULFILMENT_FACTS: (
            new_print_orders,
            partial(FULFILMENT_FACTS.build_chosen, run),
        ),
    }
    run_concurrently(
        run.spark,
        lambda: _store_kpis(run, orders, first_orders, print_order_intervals),
        lambda: kpis.quarantine_ad_responses(run),
        lambda: PAYOUT_FACTS.store(
            run, payout_facts(new_payouts, run.started_at), payouts
        ),
        *(
            partial(spec.store_missing, run, *load_args[spec], source_records[spec])
            for spec in load_args
        ),
    )
    audits = (_build_load_audit(run, spec, df) for spec, df in source_records.items())
    run.warehouse.insert_only(layout.NIGHT_AUDIT).load(
        reduce(DataFrame.unionByName, audits), run.run_id
    )


def _build_validity_intervals(run: Run, kind: RecordKind) -> DataFrame:
    visible_versions = with_row_address(run.raw.copies(kind)).filter(
        hindsight.first_visible_run_date() <= run.days.last
    )
    return hindsight.with_validity_intervals(kind.usable(visible_versions), kind.key)


def _build_narrow_validity_intervals(run: Run, kind: RecordKind) -> DataFrame:
    """Build validity intervals without the wide columns, which are read later for the inserted versions only."""
    return _build_validity_intervals(run, kind).select(
        *run.outline_columns(kind), "seen_from", "seen_until"
    )


def _build_order_facts(
    run: Run, narrow_orders: DataFrame, first_orders: DataFrame, selection: RowSelection
) -> DataFrame:
    orders = read_selected_orders(run, selection)
    enriched_orders = join_dimension(
        selection.among(narrow_orders), first_orders, ["customer_id", "business_date"]
    )
    products = hindsight.products_as_of_run(
        orders, _build_validity_intervals(run, PRODUCTS)
    )
    return order_facts(
        orders,
        products,
        enriched_orders.withColumn("customer_type", customer_type()),
        by_day=True,
    )


def _store_kpis(
    run: Run,
    orders: DataFrame,
    first_orders: DataFrame,
    print_order_intervals: DataFrame,
) -> None:
    daily_sales = fill_missing_dates(
        broadcast_join_daily(
            aggregate_sales_by_day(orders),
            hindsight.customer_counts_as_of_run(first_orders),
        ),
        run.days,
    )
    daily_ads = daily_ad_metrics(
        run.raw.table("ad_responses").filter(
            hindsight.first_visible_run_date() <= col("request_date")
        )
    )
    shop_orders = run.shop.only(print_order_intervals).filter(
        hindsight.is_current_on(run.costs.date())
    )
    validated_days = with_ads_and_costs(
        with_validation_status(daily_sales),
        daily_ads,
        run.costs.daily_costs(shop_orders),
    )
    kpis.store_validated_days(
        run,
        validated_days,
        hindsight.quotes_as_of_run(parse_quotes(run.raw.table("fx_responses"))),
    )
    kpis.load_platform_metrics(run)


def _build_load_audit(run: Run, spec: FactSpec, source_records: DataFrame) -> DataFrame:
    """Return the load counts per run date. An invalid version counts as failed in the first run that sees it."""
    # Versions first visible to these runs were fetched near the date range, so the invalid ones are already quarantined.
    rejected = spec.own(run, run.unusable(spec.source))
    dates_by_kind = {
        "stored": run.warehouse.read(spec.table).select("business_date"),
        "offered": source_records.select("business_date"),
        "rejected": rejected.select("fetch_seq", "fetched_at")
        .distinct()
        .select(hindsight.first_visible_run_date()),
    }
    tagged_dates = reduce(
        DataFrame.union,
        (
            df.toDF("date").withColumn("kind", lit(kind))
            for kind, df in dates_by_kind.items()
        ),
    )
    stored_count, source_count, rejected_count = (
        count_if(col("kind") == kind) for kind in dates_by_kind
    )
    daily_counts = tagged_dates.groupBy("date").agg(
        stored_count.alias("successful"),
        greatest(source_count - stored_count, lit(0)).alias("skipped"),
        rejected_count.alias("failed"),
    )
    audit_columns = {
        "total": expr("successful + skipped + failed"),
        "job_name": lit(spec.table.name),
    }
    return fill_missing_dates(daily_counts, run.days).withColumns(audit_columns)
