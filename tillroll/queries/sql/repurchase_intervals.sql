WITH gaps AS (
    SELECT client, name, purchase_date
           - lag(purchase_date) OVER (PARTITION BY client, name ORDER BY purchase_date) AS gap
    FROM (SELECT DISTINCT client, name, purchase_date FROM purchase_history WHERE units > 0))
SELECT name,
       count(DISTINCT client) AS buyers,
       count(DISTINCT client) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS gap_count,
       avg(gap) AS mean_gap,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap
FROM gaps
GROUP BY name
