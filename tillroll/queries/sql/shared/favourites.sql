SELECT client, item_id, purchases AS score,
       row_number() OVER (PARTITION BY client ORDER BY purchases DESC, item_id) AS rank
FROM {{counts}}
QUALIFY rank <= 5
