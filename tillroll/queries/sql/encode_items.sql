SELECT client, item_id, sum(units)::BIGINT AS units, sum(amount) AS amount
FROM purchase_history JOIN {{ids_by_name}} USING (name)
GROUP BY client, ticket_id, item_id
