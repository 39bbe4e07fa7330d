-- The three rankings per "scope" of the enclosing query's "lines".
WITH totals AS (
    SELECT scope, name, count(DISTINCT (client, ticket_id)) AS tickets,
           sum(units)::BIGINT AS units, sum(amount) AS income
    FROM lines
    GROUP BY scope, name),
sections AS (
    SELECT scope, name, income, share_pct,
           unnest(['popularity', 'units', 'income']) AS section,
           unnest([tickets, units, income])::DECIMAL(38,2) AS metric
    FROM {{shares}})
SELECT *, dense_rank() OVER (PARTITION BY scope, section ORDER BY metric DESC) AS rank
FROM sections
QUALIFY rank <= 5
