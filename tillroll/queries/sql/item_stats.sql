WITH lines AS (SELECT * FROM purchase_history WHERE units <> 0),
totals AS (SELECT *, 0 AS scope FROM {{product_totals}})
SELECT 99999 + row_number() OVER (ORDER BY name) AS item_id, * EXCLUDE (scope) FROM {{shares}}
