SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, other_id) AS rank,
       other_id, shared, cosine
FROM {{buyer_pairs}}
QUALIFY rank <= 5
