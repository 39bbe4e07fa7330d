SELECT name, min(item_id) AS item_id FROM {{saved_names}} GROUP BY name
