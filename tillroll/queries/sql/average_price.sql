WITH lines AS {{report_lines}}
SELECT name, avg_price FROM {{product_totals}}
