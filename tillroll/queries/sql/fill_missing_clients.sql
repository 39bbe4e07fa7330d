SELECT seq, ticket_id, known AS client, client IS NULL AND known IS NOT NULL AS filled
FROM (SELECT *, last_value(client IGNORE NULLS) OVER (ORDER BY seq) AS known FROM tickets)
