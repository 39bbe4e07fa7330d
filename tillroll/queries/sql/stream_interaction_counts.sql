SELECT client, name, count(DISTINCT ticket_id) AS purchases
FROM {{latest_lines}}
GROUP BY client, name
