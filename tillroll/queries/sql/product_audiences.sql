SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, client) AS rank,
       client, score
FROM {{scores}} ANTI JOIN {{counts}} USING (client, item_id)
QUALIFY rank <= 20
