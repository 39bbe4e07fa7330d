WITH lines AS (
    SELECT *
    FROM purchase_history
    JOIN (SELECT DISTINCT purchase_date AS scope FROM purchase_history)
        ON purchase_date BETWEEN scope - 27 AND scope)
SELECT scope AS end_date, name, rank, income, share_pct FROM {{rankings}} WHERE section = 'income'
