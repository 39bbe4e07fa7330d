SELECT client, item_id, sum(purchases)::BIGINT AS purchases
FROM {{parsed_counts}}
WHERE well_formed
GROUP BY client, item_id
HAVING sum(purchases) > 0
