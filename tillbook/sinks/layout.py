"""Warehouse table definitions."""

from __future__ import annotations

from tillbook.sinks.tables import TableSpec
from tillbook.sources import schemas
from tillbook.sources.records import POSITION, RecordKind


def _money_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} decimal(18,2)" for name in names)


SALES_COLUMNS = f"order_count bigint, {_money_columns_ddl('gross_sales', 'aov', 'shipping', 'discounts', 'refunds', 'fees')}"
ORDER_AMOUNT_COLUMNS = _money_columns_ddl(
    "subtotal_price", "total_price", "shipping_total", "total_discounts", "refund_total"
)

_KPI_MEASURES = f"""
    {_money_columns_ddl("gross_sales", "shipping")}, order_count bigint, {_money_columns_ddl("aov")},
    new_customers bigint, returning_customers bigint,
    {_money_columns_ddl("ad_spend")}, impressions bigint, ad_clicks bigint, {_money_columns_ddl("ctr", "cpc", "roas", "cogs")}
"""
_LOAD_COUNTS = "successful bigint, skipped bigint, failed bigint, total bigint"

ORDER_FACTS = TableSpec(
    "order_facts",
    f"""
    order_id string, business_date date, order_number bigint, date_created string, order_status string,
    {_money_columns_ddl("total_revenue", "subtotal", "tax_amount", "shipping_cost", "discount_amount", "net_revenue")},
    customer_email string, customer_type string, customer_name string,
    country string, state_province string, city string,
    product_categories array<string>, items_count bigint, payment_method string, fulfillment_status string,
    tags array<string>, processing_days bigint, aov_category string, has_refund boolean, traffic_source string,
    customer_id bigint, created_at timestamp
    """,
    key=("order_id",),
    dated_by="business_date",
)

# Stored in order facts so that later loads can classify customers; excluded from reports.
CUSTOMER_HISTORY = ("customer_id", "created_at")

SESSION_FACTS = TableSpec(
    "session_facts",
    f"""
    session_id string, business_date date, date string, order_number bigint, visitor_type string,
    traffic_source string, medium string, utm_campaign string, source_details string,
    referral_website string, utm_parameters string, device_type string,
    country string, state_province string, city string, timezone string,
    entry_page string, exit_page string, {_money_columns_ddl("order_value")}, products_viewed array<string>,
    converted boolean, bounce_rate boolean, cart_added boolean, checkout_started boolean
    """,
    key=("session_id",),
    dated_by="business_date",
    has_key_index=True,
)

FULFILMENT_FACTS = TableSpec(
    "fulfilment_facts",
    f"""
    order_id string, business_date date, date string, created_at string, sent_to_production string,
    store_order_id string, status string, fulfillment_type string, order_type string,
    shipping_method string, shop_name string,
    {_money_columns_ddl("total_revenue", "shipping_revenue", "tax_amount", "product_cogs", "shipping_cogs", "total_cogs")},
    {_money_columns_ddl("gross_profit", "net_profit", "average_item_cost")},
    gross_margin decimal(18,1), net_margin decimal(18,1), items_count bigint, variant_count bigint,
    lead_time_hours decimal(18,1), provider_performance string, processing_status string,
    product_titles array<string>, blueprint_ids string, primary_category string,
    print_provider string, provider_name string,
    customer_name string, customer_country string, customer_state string, shipping_zone string
    """,
    key=("order_id",),
    dated_by="business_date",
)

PAYOUT_FACTS = TableSpec(
    "payout_facts",
    f"""
    payout_id string, business_date date, settlement_date timestamp, settlement_date_formatted string,
    payout_status string, transaction_type string, currency string,
    {_money_columns_ddl("gross_sales", "processing_fee", "net_amount", "fee_rate_percent", "refunds_gross", "refunds_fee")},
    {_money_columns_ddl("adjustments_gross", "adjustments_fee", "reserved_funds_gross", "reserved_funds_fee")},
    {_money_columns_ddl("retried_payouts_gross", "retried_payouts_fee")},
    payout_graphql_id string, data_source string, extraction_timestamp timestamp
    """,
    key=("payout_id",),
    dated_by="business_date",
)

# Origin of a day's KPIs. A day imported from a page has only the measures stored on pages.
FROM_JOB = "job"
FROM_PAGE = "page"
FROM_RESTATEMENT = "restatement"

DAILY_KPIS = TableSpec(
    "daily_kpis",
    f"""
    date date, {_KPI_MEASURES}, {_money_columns_ddl("discounts", "refunds", "fees")},
    exchange_rate decimal(18,6), {_money_columns_ddl("profit_usd", "profit_eur")},
    has_ads boolean, has_cogs boolean, fx_fallback boolean, origin string
    """,
    key=("date",),
)

PLATFORM_METRICS = TableSpec(
    "platform_metrics",
    f"date date, platform string, metric_type string, {_money_columns_ddl('amount')}, "
    "category string, subcategory string, description string",
    key=("date", "platform", "metric_type"),
)

RESTATEMENTS = TableSpec(
    "restatements", "run_id string, date date, outcome string", key=("run_id", "date")
)

# The two customer history tables. Read them through ``tillbook.jobs.history``.
CUSTOMER_DAYS = TableSpec(
    "customer_days",
    "customer_id bigint, date date, order_count bigint, first_at timestamp",
    key=("customer_id", "date"),
    bucketed_by="customer_id",
)

ORDER_LOCATIONS = TableSpec(
    "order_places",
    "order_id bigint, is_ingested boolean, fetch_seq bigint, position int, "
    "customer_id bigint, created_at timestamp, date date",
    key=("order_id",),
    dated_by="date",
    bucketed_by="order_id",
)

# A row with a null month records the period through which the books are closed.
POSTINGS = TableSpec(
    "postings",
    f"close_month date, month date, order_count bigint, {_money_columns_ddl('gross_sales', 'refund_total', 'cogs')}, "
    "is_adjustment boolean",
    key=("close_month", "month"),
)

DAILY_SALES = TableSpec(
    "daily_sales", f"date date, {SALES_COLUMNS}, refreshed boolean", key=("date",)
)

DAILY_ORDER_SUMMARY = TableSpec(
    "daily_order_summary",
    f"date date, order_count bigint, {_money_columns_ddl('total_revenue', 'average_order')}",
    key=("date",),
)

LOADED_PAYOUT_TOTALS = TableSpec(
    "loaded_payout_totals",
    "run_id string, currency string, payout_count bigint, "
    + _money_columns_ddl(
        "total_gross",
        "total_fees",
        "total_net",
        "total_refunds",
        "total_adjustments",
        "average_fee_rate",
    ),
    key=("run_id", "currency"),
)

CURRENT_ORDERS = TableSpec(
    "current_orders",
    f"{schemas.RAW_TABLES['store_orders']}, business_date date, change string",
    key=("id",),
    dated_by="business_date",
)

FIRST_SEEN_ORDERS = TableSpec(
    "first_sightings",
    "order_id string, origin string, fetch_seq bigint, business_date date, financial_status string, "
    + _money_columns_ddl("total_price"),
    key=("order_id",),
    dated_by="business_date",
)

CURRENT_PRODUCTS = TableSpec(
    "current_products",
    "product_id bigint, product_type string, tags string, origin string",
    key=("product_id",),
)

QUARANTINE = TableSpec(
    "quarantine",
    "source_table string, fetch_seq bigint, position int, record_id string, reason string, content string",
    key=("fetch_seq", "position"),
)

DAY_ALERTS = TableSpec(
    "day_alerts",
    f"date date, reason string, order_count bigint, {_money_columns_ddl('gross_sales', 'aov')}",
    key=("date", "reason"),
)

LOAD_LOG = TableSpec(
    "load_log",
    f"job_name string, load_id string, {_LOAD_COUNTS}",
    key=("job_name", "load_id"),
)

DAILY_LOAD_AUDIT = TableSpec(
    "daily_load_audit",
    f"report string, run_date date, {_LOAD_COUNTS}, run_ok boolean",
    key=("report", "run_date"),
)

NIGHT_AUDIT = TableSpec(
    "night_audit",
    f"job_name string, date date, {_LOAD_COUNTS}",
    key=("job_name", "date"),
)

JOB_LOG = TableSpec(
    "job_log",
    "run_id string, days string, job_name string, status string, detail string",
    key=("run_id", "days", "job_name"),
)

MODEL_QUALITY = TableSpec(
    "model_quality",
    "model string, metric string, value double, baseline double, row_count bigint",
    key=("model", "metric"),
)

SEGMENT_CENTRES = TableSpec(
    "segment_centres",
    "segment int, customers bigint, centre array<double>, recency_days double, order_count double, revenue double",
    key=("segment",),
)

UPSERT_TABLES = (
    DAILY_KPIS,
    PLATFORM_METRICS,
    DAILY_SALES,
    DAILY_ORDER_SUMMARY,
    LOADED_PAYOUT_TOTALS,
    CURRENT_ORDERS,
    CURRENT_PRODUCTS,
    DAILY_LOAD_AUDIT,
    SEGMENT_CENTRES,
)


def build_ingested_spec(kind: RecordKind) -> TableSpec:
    """Build the spec for the table of all valid record versions in saved responses, with every raw column."""
    columns = f"{schemas.RAW_TABLES[kind.table]}, {POSITION} int"
    return TableSpec(f"ingested_{kind.table}", columns, key=("fetch_seq", POSITION))


def build_fetch_log_spec(kind: RecordKind) -> TableSpec:
    """Build the spec for the table that logs the outcome of each response ingested for ``kind``."""
    return TableSpec(
        f"fetches_{kind.table}",
        f"{schemas.FETCH_METADATA_SCHEMA}, outcome string",
        key=("fetch_seq", "outcome"),
    )
