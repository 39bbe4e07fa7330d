-- Statistics per product of the enclosing query's "lines". Prices are rounded in whole numbers.
SELECT name,
       (sign(sum(micros)) * ((2 * abs(sum(micros)) + count(*) * 10000) // (count(*) * 20000)))
           ::BIGINT / 100 AS avg_price,
       sum(units)::BIGINT AS units,
       sum(amount) AS income,
       count(DISTINCT (client, ticket_id)) AS times_purchased
FROM (SELECT *, sign(amount) * sign(units)
                * (((abs(amount)::DECIMAL(38,2) * 2000000)::HUGEINT + abs(units))
                   // (2 * abs(units))) AS micros
      FROM lines)
GROUP BY name
