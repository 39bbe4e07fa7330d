WITH ranked AS (
    SELECT name, purchase_date >= DATE '2016-09-02' AS is_new, sum(amount) AS income,
           dense_rank() OVER (PARTITION BY is_new ORDER BY sum(amount) DESC) AS rank
    FROM {{lines}}
    WHERE purchase_date BETWEEN DATE '2016-06-04' AND DATE '2016-11-30'
    GROUP BY name, is_new)
SELECT name, o.income AS old_income, n.income AS new_income, o.rank AS old_rank, n.rank AS new_rank,
       coalesce(n.income, 0) - coalesce(o.income, 0) AS income_change, o.rank - n.rank AS rank_gain
FROM (FROM ranked WHERE NOT is_new) AS o FULL JOIN (FROM ranked WHERE is_new) AS n USING (name)
