WITH lines AS {{lines_without_retries}}
SELECT * FROM {{product_totals}}
