WITH lines AS {{lines}}
SELECT 99999 + row_number() OVER (ORDER BY name) AS item_id, name, avg_price
FROM {{product_totals}}
