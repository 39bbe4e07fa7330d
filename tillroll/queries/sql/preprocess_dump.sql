WITH lines AS (
    FROM {{dump_lines}} WHERE purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30')
SELECT 99999 + row_number() OVER (ORDER BY name) AS item_id, * FROM {{product_totals}}
