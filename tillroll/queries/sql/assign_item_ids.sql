SELECT 99999 + row_number() OVER (ORDER BY name) AS item_id, name
FROM {{report_lines}}
GROUP BY name
