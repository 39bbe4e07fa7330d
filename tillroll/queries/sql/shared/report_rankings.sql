WITH lines AS (SELECT *, 0 AS scope FROM {{report_lines}})
SELECT * FROM {{rankings}}
