WITH lines AS (SELECT * FROM purchase_history WHERE units <> 0)
SELECT concat_ws('     ', 99999 + row_number() OVER (ORDER BY name), name,
                 avg_price::DECIMAL(18,2), units, income, times_purchased) AS line
FROM {{product_totals}}
QUALIFY NOT regexp_matches(line, '[\r\n]')
