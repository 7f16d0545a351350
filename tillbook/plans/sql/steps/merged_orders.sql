-- The current orders after the responses have replaced or added theirs.
SELECT *, CASE
    WHEN origin = 'table' THEN 'kept'
    WHEN count(*) OVER (PARTITION BY id) = 2 THEN 'updated'
    ELSE 'inserted'
END AS change
FROM usable_orders
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY id ORDER BY origin = 'table') = 1
