-- Store order copies of the table and of the responses, with the reason why a copy is unusable.
WITH copies AS (
    SELECT DISTINCT 'table' AS origin, 0 AS place, * FROM store_orders
    UNION ALL BY NAME
    SELECT 'response' AS origin, place, fetch_seq, fetched_at, unnest(from_json(doc, '{
        "id": "BIGINT", "created_at": "VARCHAR", "financial_status": "VARCHAR", "landing_site": "VARCHAR",
        "total_price": "VARCHAR", "subtotal_price": "VARCHAR", "total_tax": "VARCHAR", "total_discounts": "VARCHAR",
        "customer": {"id": "BIGINT"}, "shipping_address": {"country": "VARCHAR"},
        "shipping_lines": [{"price": "VARCHAR"}], "line_items": [{"product_id": "BIGINT", "title": "VARCHAR"}],
        "refunds": [{"refund_line_items": [{"subtotal": "VARCHAR"}]}]}'))
    FROM response_documents
    WHERE endpoint = 'orders'
)
SELECT *,
    [line.price FOR line IN coalesce(shipping_lines, [])] AS shipping_prices,
    [line.subtotal FOR line IN flatten([r.refund_line_items FOR r IN coalesce(refunds, [])])] AS refund_amounts,
    CASE
        WHEN id IS NULL THEN 'missing_id'
        WHEN try_cast(created_at AS TIMESTAMPTZ) IS NULL
            OR created_at NOT SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)' THEN 'bad_time'
        WHEN total_price IS NULL OR subtotal_price IS NULL THEN 'missing_amount'
        WHEN list_bool_or([
            amount NOT SIMILAR TO '-?\d{1,10}(\.\d\d?)?'
            FOR amount IN [total_price, subtotal_price, total_tax, total_discounts] || shipping_prices || refund_amounts
        ]) THEN 'bad_number'
    END AS reason
FROM copies
