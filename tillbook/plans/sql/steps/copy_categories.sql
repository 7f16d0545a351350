WITH lines AS (
    SELECT fetch_seq, unnest(line_items).product_id AS product_id FROM table_orders
), matched AS (
    SELECT fetch_seq, count(*) AS matched_lines, flatten(list([product_type] || [
        regexp_replace(tag, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR tag IN split(coalesce(tags, ''), ', ')
    ])) AS names
    FROM lines JOIN current_products USING (product_id)
    GROUP BY fetch_seq
)
SELECT fetch_seq,
    list_sort(list_distinct([name FOR name IN coalesce(names, []) IF name <> ''])) AS product_categories,
    line_count - coalesce(matched_lines, 0) AS unmatched_lines
FROM table_orders LEFT JOIN matched USING (fetch_seq)
