WITH best AS (
    SELECT client, item_id,
           row_number() OVER (PARTITION BY client ORDER BY score DESC, item_id) AS rank
    FROM {{scores}}
    WHERE client IN (SELECT client FROM run_requests)
    QUALIFY rank <= 5),
bought AS (FROM {{counts}} JOIN {{product_vectors}} USING (item_id))
SELECT best.client, rank, best.item_id, bought.item_id AS because_item_id,
       purchases * list_dot_product(own.features, bought.features) AS support
FROM best
JOIN {{product_vectors}} AS own USING (item_id)
LEFT JOIN bought ON bought.client = best.client AND bought.item_id <> best.item_id
QUALIFY row_number() OVER (PARTITION BY best.client, rank
                           ORDER BY support DESC, bought.item_id) = 1
