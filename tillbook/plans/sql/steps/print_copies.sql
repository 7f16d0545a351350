-- Print order copies of the table and of the responses, with the reason why a copy is unusable.
WITH copies AS (
    SELECT DISTINCT 'table' AS origin, 0 AS place, * FROM fulfilment_orders
    UNION ALL BY NAME
    SELECT 'response' AS origin, place, fetch_seq, fetched_at, shop_id, unnest(from_json(doc, '{
        "id": "VARCHAR", "created_at": "VARCHAR", "sent_to_production_at": "VARCHAR", "status": "VARCHAR",
        "fulfilment_type": "VARCHAR", "shipping_method": "VARCHAR",
        "total_price": "VARCHAR", "total_shipping": "VARCHAR", "total_tax": "VARCHAR",
        "line_items": [{"product_id": "VARCHAR", "print_provider_id": "VARCHAR", "quantity": "VARCHAR",
            "cost": "VARCHAR", "shipping_cost": "VARCHAR"}],
        "address_to": {"first_name": "VARCHAR", "last_name": "VARCHAR", "country": "VARCHAR", "region": "VARCHAR"},
        "metadata": {"shop_order_id": "VARCHAR", "order_type": "VARCHAR"}}'))
    FROM response_documents
    WHERE endpoint = 'fulfilment'
)
SELECT *, CASE
    WHEN coalesce(id, '') = '' THEN 'missing_id'
    WHEN try_cast(created_at AS TIMESTAMPTZ) IS NULL
        OR created_at NOT SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)' THEN 'bad_time'
    WHEN list_bool_or([
        number NOT SIMILAR TO '-?\d{1,8}'
        FOR number IN [total_price, total_shipping, total_tax]
            || flatten([[line.quantity, line.cost, line.shipping_cost] FOR line IN coalesce(line_items, [])])
    ]) THEN 'bad_number'
END AS reason
FROM copies
