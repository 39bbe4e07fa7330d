WITH lines AS {{lines_without_retries}}
SELECT end_date, name,
       dense_rank() OVER (PARTITION BY end_date ORDER BY sum(units) DESC) AS rank,
       sum(units)::BIGINT AS units
FROM lines
JOIN (SELECT DISTINCT purchase_date AS end_date FROM lines)
    ON purchase_date BETWEEN end_date - 6 AND end_date
GROUP BY end_date, name
QUALIFY rank <= 5
