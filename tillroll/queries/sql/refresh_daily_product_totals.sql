SELECT purchase_date, name, count(*) AS line_count, sum(units)::BIGINT AS units,
       sum(amount) AS income
FROM {{lines_without_retries}}
WHERE purchase_date IS NOT NULL
GROUP BY purchase_date, name
