"""Definitions of the six reports, mapping table columns to property labels and kinds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    size,
    substring,
    transform,
    when,
)

from tillbook.functions.money import RATE_TYPE, to_money
from tillbook.functions.text import (
    null_if_empty,
    default_if_null,
    default_if_empty,
    trimmed,
)
from tillbook.functions.times import normalize_timestamp, parse_date_prefix
from tillbook.sinks.pages import Property, Report
from tillbook.sources.pages import KPI_COUNTS, KPI_LABELS, kpi_title

# Page limits for list properties: the number of entries, and the length of a product title entry.
MAX_LIST_ENTRIES = 10
MAX_TITLE_LENGTH = 100

_COUNT_TYPE = "bigint"
_ONE_DECIMAL_TYPE = "decimal(18,1)"


def _truncate_list(column: str) -> Column:
    """Truncate an array to ``MAX_LIST_ENTRIES``. An empty array becomes null, so the property is omitted."""
    return when(size(column) > 0, F.slice(column, 1, MAX_LIST_ENTRIES))


def _truncate_titles(titles: Column) -> Column:
    return transform(titles, lambda title: substring(title, 1, MAX_TITLE_LENGTH))


ORDER_REPORT = Report(
    "orders",
    {"order_id": "string"},
    (
        Property("Order ID", "title", "order_id"),
        Property("Order Number", "number", "order_number", _COUNT_TYPE),
        Property("Date Created", "date", lambda: parse_date_prefix("date_created")),
        Property("Order Status", "select", "order_status"),
        Property("Total Revenue", "number", "total_revenue"),
        Property("Subtotal", "number", "subtotal"),
        Property("Tax Amount", "number", "tax_amount"),
        Property("Shipping Cost", "number", "shipping_cost"),
        Property("Discount Amount", "number", "discount_amount"),
        Property("Net Revenue", "number", "net_revenue"),
        Property("Customer Email", "email", lambda: null_if_empty("customer_email")),
        Property("Customer Type", "select", "customer_type"),
        Property("Customer Name", "rich_text", "customer_name"),
        Property("Country", "select", "country"),
        Property("State/Province", "rich_text", "state_province"),
        Property("City", "rich_text", "city"),
        Property(
            "Product Categories",
            "multi_select",
            lambda: _truncate_list("product_categories"),
        ),
        Property("Items Count", "number", "items_count", _COUNT_TYPE),
        Property("Payment Method", "select", "payment_method"),
        Property(
            "Tags",
            "multi_select",
            lambda: F.filter(_truncate_list("tags"), lambda tag: trimmed(tag) != ""),
        ),
        Property("Processing Days", "number", "processing_days", _COUNT_TYPE),
        Property("AOV Category", "select", "aov_category"),
        Property("Has Refund", "checkbox", "has_refund"),
        Property("Traffic Source", "select", "traffic_source"),
    ),
)

SESSION_REPORT = Report(
    "sessions",
    {"session_id": "string"},
    (
        Property("Session ID", "title", "session_id"),
        Property("Date", "date", lambda: parse_date_prefix("date")),
        Property("Order Number", "rich_text", "order_number"),
        Property("Visitor Type", "select", "visitor_type"),
        Property("Traffic Source", "select", "traffic_source"),
        Property("Medium", "select", "medium"),
        Property("Campaign Name", "rich_text", "utm_campaign"),
        Property(
            "Source Details",
            "rich_text",
            lambda: default_if_empty("referral_website", col("source_details")),
        ),
        Property("UTM Parameters", "rich_text", "utm_parameters"),
        Property("Device Type", "select", "device_type"),
        Property("Country", "select", "country"),
        Property("State/Province", "rich_text", "state_province"),
        Property("City", "rich_text", "city"),
        Property("Timezone", "select", "timezone"),
        Property("Entry Page", "rich_text", "entry_page"),
        Property("Exit Page URL", "rich_text", "exit_page"),
        Property("Order Value", "number", "order_value"),
        Property(
            "Product Categories",
            "multi_select",
            lambda: _truncate_titles(
                array_remove(_truncate_list("products_viewed"), "")
            ),
        ),
        Property("Converted", "checkbox", "converted"),
        Property("Bounce Rate", "checkbox", "bounce_rate"),
        Property("Cart Added", "checkbox", "cart_added"),
        Property("Checkout Started", "checkbox", "checkout_started"),
    ),
)

FULFILMENT_REPORT = Report(
    "fulfilment",
    {"order_id": "string"},
    (
        Property("Order ID", "title", "order_id"),
        Property("Date", "date", lambda: parse_date_prefix("date")),
        Property("Created At", "date", lambda: normalize_timestamp("created_at")),
        Property(
            "Sent to Production",
            "date",
            lambda: normalize_timestamp("sent_to_production"),
        ),
        Property("Shopify Order ID", "rich_text", "store_order_id"),
        Property("Status", "select", "status"),
        Property("Fulfillment Type", "select", "fulfillment_type"),
        Property("Order Type", "select", "order_type"),
        Property("Shipping Method", "select", "shipping_method"),
        Property("Shop Name", "rich_text", "shop_name"),
        Property("Total Revenue", "number", "total_revenue"),
        Property("Shipping Revenue", "number", "shipping_revenue"),
        Property("Tax Amount", "number", "tax_amount"),
        Property("Product COGS", "number", "product_cogs"),
        Property("Shipping COGS", "number", "shipping_cogs"),
        Property("Total COGS", "number", "total_cogs"),
        Property("Gross Profit", "number", "gross_profit"),
        Property("Net Profit", "number", "net_profit"),
        Property("Average Item Cost", "number", "average_item_cost"),
        Property("Gross Margin", "number", "gross_margin", _ONE_DECIMAL_TYPE),
        Property("Net Margin", "number", "net_margin", _ONE_DECIMAL_TYPE),
        Property("Items Count", "number", "items_count", _COUNT_TYPE),
        Property("Variant Count", "number", "variant_count", _COUNT_TYPE),
        Property("Lead Time Hours", "number", "lead_time_hours", _ONE_DECIMAL_TYPE),
        Property("Provider Performance", "select", "provider_performance"),
        Property("Processing Status", "select", "processing_status"),
        Property(
            "Product Titles",
            "multi_select",
            lambda: _truncate_titles(F.slice("product_titles", 1, MAX_LIST_ENTRIES)),
        ),
        Property("Blueprint IDs", "rich_text", "blueprint_ids"),
        Property("Primary Category", "select", "primary_category"),
        Property("Print Provider", "rich_text", "print_provider"),
        Property("Provider Name", "rich_text", "provider_name"),
        Property("Customer Country", "select", "customer_country"),
        Property("Customer State", "select", "customer_state"),
        Property("Shipping Zone", "select", "shipping_zone"),
    ),
    explicit_nulls=True,
)


def build_payout_report(run_date: date) -> Report:
    """Build the payout report, using ``run_date`` as each page's extraction date."""
    return Report(
        "payouts",
        {"payout_id": "string"},
        (
            Property("Payout ID", "title", "payout_id"),
            Property("Settlement Date", "date", "settlement_date_formatted"),
            Property(
                "Payout Status",
                "select",
                lambda: default_if_null("payout_status", "paid"),
            ),
            Property(
                "Transaction Type",
                "select",
                lambda: default_if_null("transaction_type", "DEPOSIT"),
            ),
            Property("Currency", "select", "currency"),
            Property("Gross Sales", "number", "gross_sales"),
            Property("Processing Fee", "number", "processing_fee"),
            Property("Net Amount", "number", "net_amount"),
            Property("Fee Rate %", "number", "fee_rate_percent"),
            Property("Refunds Gross", "number", "refunds_gross"),
            Property("Refunds Fee", "number", "refunds_fee"),
            Property(
                "Total Fees",
                "number",
                lambda: to_money(col("processing_fee") + col("refunds_fee")),
            ),
            Property(
                "GraphQL ID",
                "rich_text",
                lambda: default_if_null("payout_graphql_id", ""),
            ),
            Property("Extraction Timestamp", "date", lambda: lit(run_date)),
        ),
    )


KPI_REPORT = Report(
    "daily_kpis",
    {"date": "date"},
    (
        Property("ID", "title", lambda: kpi_title("date")),
        Property("Date", "date", "date"),
        *(
            (
                Property(label, "number", name, _COUNT_TYPE)
                if name in KPI_COUNTS
                else Property(label, "number", name)
            )
            for name, label in KPI_LABELS.items()
        ),
        Property("Exchange Rate", "number", "exchange_rate", RATE_TYPE),
    ),
    number_type="decimal(24,6)",
)

PLATFORM_METRIC_REPORT = Report(
    "platform_metrics",
    {"date": "date", "platform": "string", "metric_type": "string"},
    (
        Property("Date", "date", "date"),
        Property("Platform", "select", "platform"),
        Property("Metric Type", "select", "metric_type"),
        Property("Amount", "number", "amount"),
        Property("Category", "select", "category"),
        Property("Subcategory", "select", "subcategory"),
        Property("Description", "rich_text", "description"),
    ),
)
