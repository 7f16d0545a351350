WITH lines AS (
    SELECT origin, fetch_seq, place,
        generate_subscripts(line_items, 1) AS line, unnest(line_items).product_id AS product_id
    FROM usable_prints
), named AS (
    SELECT origin, fetch_seq, place,
        list(coalesce(nullif(title, ''), 'Product ' || product_id[:8]) ORDER BY line) AS titles,
        string_agg(DISTINCT blueprint_id, ', ' ORDER BY blueprint_id) FILTER (blueprint_id <> '') AS blueprints
    FROM lines LEFT JOIN fulfilment_catalogue USING (product_id)
    WHERE product_id <> ''
    GROUP BY ALL
)
SELECT origin, fetch_seq, place, coalesce(titles, []) AS product_titles, coalesce(blueprints, '') AS blueprint_ids,
    lower(array_to_string(titles, ' ')) AS wording,
    CASE
        WHEN regexp_matches(wording, 'shirt|tee') THEN 'shirt'
        WHEN regexp_matches(wording, 'hoodie|sweatshirt') THEN 'hoodie'
        WHEN regexp_matches(wording, 'mug|cup') THEN 'mug'
        WHEN regexp_matches(wording, 'poster|print') THEN 'poster'
        WHEN regexp_matches(wording, 'bag|tote') THEN 'bag'
        WHEN regexp_matches(wording, 'case|phone') THEN 'phone_case'
        WHEN regexp_matches(wording, 'sticker|decal') THEN 'sticker'
        ELSE 'other'
    END AS primary_category
FROM usable_prints LEFT JOIN named USING (origin, fetch_seq, place)
