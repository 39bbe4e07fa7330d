WITH priced AS (
    SELECT *, ((sign(amount) * sign(units)
                * (((abs(amount) * 200)::HUGEINT + abs(units)) // (2 * abs(units))))::BIGINT
               * 0.01)::DECIMAL(18,2) AS price
    FROM purchase_history
    WHERE units <> 0),
medians AS (
    SELECT name, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY name
    HAVING count(*) >= 3)
SELECT client, ticket_id, name, purchase_date, price, median_price
FROM priced JOIN medians USING (name)
WHERE median_price > 0 AND (price > 3 * median_price OR 3 * price < median_price)
