WITH neighbours AS (
    FROM {{buyer_pairs}}
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY shared DESC, other_id) <= 20),
scores AS (
    SELECT client, other_id AS item_id, sum(purchases * shared)::BIGINT AS score
    FROM {{counts}} JOIN neighbours USING (item_id)
    GROUP BY client, other_id)
SELECT client, row_number() OVER (PARTITION BY client ORDER BY score DESC, item_id) AS rank,
       item_id, score
FROM scores ANTI JOIN {{counts}} USING (client, item_id)
QUALIFY rank <= 5
