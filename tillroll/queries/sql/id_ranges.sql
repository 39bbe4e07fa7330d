SELECT min(client) AS min_client, max(client) AS max_client,
       min(item_id) AS min_item_id, max(item_id) AS max_item_id
FROM {{counts}}
