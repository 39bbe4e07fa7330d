SELECT item_id, sum(purchases)::BIGINT AS times_purchased FROM {{counts}} GROUP BY item_id
