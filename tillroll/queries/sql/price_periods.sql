WITH daily AS (
    SELECT name, purchase_date, ((amount * 200)::HUGEINT + units) // (2 * units) AS cents
    FROM purchase_history
    WHERE units > 0 AND amount > 0
    GROUP BY name, purchase_date, cents
    QUALIFY row_number() OVER (PARTITION BY name, purchase_date
                               ORDER BY count(*) DESC, cents DESC) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY purchase_date)
              - row_number() OVER (PARTITION BY name, cents ORDER BY purchase_date) AS island
    FROM daily)
SELECT name, min(purchase_date) AS valid_from,
       lead(min(purchase_date)) OVER (PARTITION BY name ORDER BY min(purchase_date)) - 1
           AS valid_to,
       (cents::BIGINT * 0.01)::DECIMAL(18,2) AS price,
       count(*) AS selling_days
FROM islands
GROUP BY name, cents, island
