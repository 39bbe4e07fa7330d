SELECT client, ticket_id, name, units, amount, amount::DOUBLE / nullif(units, 0) AS unit_price
FROM purchase_history
