SELECT item_id, sum(units)::BIGINT AS units, sum(amount) AS income
FROM purchase_history JOIN {{ids_by_name}} USING (name)
GROUP BY item_id
