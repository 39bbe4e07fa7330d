WITH gaps AS (
    SELECT *, epoch_ms(sold_at) - lag(epoch_ms(sold_at))
                  OVER (PARTITION BY client, mall ORDER BY sold_at) AS millis
    FROM {{timely_sales}}
    WHERE client IS NOT NULL AND mall IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (millis > 30 * 60000)
                  OVER (PARTITION BY client, mall ORDER BY sold_at) AS visit
    FROM gaps)
SELECT client, mall, min(sold_at) AS first_at, max(sold_at) AS last_at,
       count(*) AS ticket_count, sum(amount) AS amount
FROM numbered
GROUP BY client, mall, visit
