SELECT * FROM purchase_history ANTI JOIN tickets USING (ticket_id)
UNION ALL
SELECT client, ticket_id, name, units, amount, purchase_date, mall
FROM {{latest_lines}}
WHERE purchase_date IS NOT NULL
