SELECT client, item_id, count(DISTINCT ticket_id) AS purchases
FROM purchase_history JOIN {{ids_by_name}} USING (name)
GROUP BY client, item_id
