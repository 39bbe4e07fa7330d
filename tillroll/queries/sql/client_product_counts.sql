SELECT client, 99999 + dense_rank() OVER (ORDER BY name) AS item_id,
       count(DISTINCT ticket_id) AS purchases
FROM {{lines}}
GROUP BY client, name
