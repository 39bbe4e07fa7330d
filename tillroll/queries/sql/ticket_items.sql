SELECT client, ticket_id, name, sum(units)::BIGINT AS units, sum(amount) AS amount
FROM {{lines}}
GROUP BY ALL
