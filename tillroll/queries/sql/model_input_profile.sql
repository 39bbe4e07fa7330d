SELECT count(*) FILTER (well_formed) AS good_lines,
       count(*) FILTER (NOT well_formed) AS bad_lines,
       min(client) AS min_client, max(client) AS max_client,
       min(item_id) AS min_item_id, max(item_id) AS max_item_id,
       count(DISTINCT client) AS client_count,
       count(DISTINCT item_id) AS product_count,
       count(DISTINCT item_id) FILTER (name IS NULL) AS unnamed_products
FROM {{parsed_counts}} LEFT JOIN {{saved_names}} USING (item_id)
