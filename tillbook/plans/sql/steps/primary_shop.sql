SELECT id AS shop_id, coalesce(title, 'Unknown Shop') AS shop_name
FROM fulfilment_shops
ORDER BY list_position, id
LIMIT 1
