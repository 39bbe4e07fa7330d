WITH totals AS (
    SELECT name, sum(amount) AS income, 0 AS scope FROM {{report_lines}} GROUP BY name)
SELECT * EXCLUDE (scope) FROM {{shares}}
