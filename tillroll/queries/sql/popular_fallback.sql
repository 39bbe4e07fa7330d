WITH lines AS {{lines}},
usual AS (
    SELECT client, mall
    FROM lines ANTI JOIN client_factors USING (client)
    GROUP BY client, mall
    QUALIFY row_number() OVER (
        PARTITION BY client ORDER BY mall IS NULL, count(DISTINCT ticket_id) DESC, mall) = 1),
leaders AS (
    SELECT mall, name, count(DISTINCT (client, ticket_id)) AS times_purchased,
           row_number() OVER (PARTITION BY mall ORDER BY times_purchased DESC, name) AS rank
    FROM (FROM lines WHERE mall IS NOT NULL UNION ALL SELECT * REPLACE (NULL AS mall) FROM lines)
    GROUP BY mall, name
    QUALIFY rank <= 5)
SELECT client, rank, usual.mall, name, times_purchased
FROM usual JOIN leaders ON usual.mall IS NOT DISTINCT FROM leaders.mall
