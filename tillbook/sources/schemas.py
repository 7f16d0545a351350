"""Explicit schemas of the raw tables. Timestamps and numbers arrive as strings and are validated later."""

FETCH_METADATA_SCHEMA = "fetch_seq bigint, fetched_at timestamp"

STORE_ORDER_SCHEMA = """
    id bigint, order_number bigint, created_at string,
    financial_status string, fulfillment_status string,
    total_price string, subtotal_price string, total_tax string, total_discounts string,
    email string, contact_email string, tags string,
    landing_site string, referring_site string, source_name string,
    customer struct<id bigint, email string, first_name string, last_name string>,
    shipping_address struct<
        name string, first_name string, last_name string, country string, province string, city string>,
    shipping_lines array<struct<price string>>,
    line_items array<struct<product_id bigint, title string>>,
    fulfillments array<struct<status string, created_at string>>,
    refunds array<struct<refund_line_items array<struct<subtotal string>>>>
"""

PRODUCT_SCHEMA = "id bigint, product_type string, tags string"

PRINT_ORDER_SCHEMA = """
    id string, created_at string, sent_to_production_at string,
    status string, fulfilment_type string, shipping_method string,
    total_price string, total_shipping string, total_tax string,
    line_items array<struct<
        product_id string, print_provider_id string, quantity string, cost string, shipping_cost string>>,
    address_to struct<first_name string, last_name string, country string, region string>,
    metadata struct<shop_order_id string, order_type string>
"""

PAYOUT_SUMMARY_FIELDS = (
    "charges_gross",
    "charges_fee",
    "refunds_fee_gross",
    "refunds_fee",
    "adjustments_gross",
    "adjustments_fee",
    "reserved_funds_gross",
    "reserved_funds_fee",
    "retried_payouts_gross",
    "retried_payouts_fee",
)

_AMOUNT_WITH_CURRENCY = "struct<amount string, currency_code string>"

PAYOUT_SCHEMA = f"""
    id string, legacy_resource_id string, issued_at string, status string, transaction_type string,
    net {_AMOUNT_WITH_CURRENCY},
    summary struct<{", ".join(f"{name} {_AMOUNT_WITH_CURRENCY}" for name in PAYOUT_SUMMARY_FIELDS)}>
"""

RAW_TABLES = {
    "store_orders": f"{FETCH_METADATA_SCHEMA}, {STORE_ORDER_SCHEMA}",
    "store_products": f"{FETCH_METADATA_SCHEMA}, {PRODUCT_SCHEMA}",
    "store_payouts": f"{FETCH_METADATA_SCHEMA}, {PAYOUT_SCHEMA}",
    "fulfilment_orders": f"{FETCH_METADATA_SCHEMA}, shop_id bigint, {PRINT_ORDER_SCHEMA}",
    "fulfilment_catalogue": "product_id string, title string, blueprint_id string",
    "fulfilment_shops": "id bigint, title string, list_position int",
    "saved_responses": f"{FETCH_METADATA_SCHEMA}, endpoint string, shop_id bigint, body string",
    "ad_responses": f"{FETCH_METADATA_SCHEMA}, request_date date, body string",
    "fx_responses": f"{FETCH_METADATA_SCHEMA}, request_date date, body string",
    "kpi_pages": "page_id string, created_time timestamp, properties_json string",
    "fact_pages": "page_id string, report string, created_time timestamp, properties_json string",
}
