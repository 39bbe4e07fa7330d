SELECT client, row_number() OVER (PARTITION BY client ORDER BY score DESC, item_id) AS rank,
       item_id, score
FROM {{scores}} ANTI JOIN {{counts}} USING (client, item_id)
QUALIFY rank <= 5
