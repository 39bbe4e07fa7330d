-- The enclosing query's "totals", with each income's share of its scope's, rounded half away.
SELECT *,
       (sign(income) * sign(total_income)
        * (((abs(income) * 2000000)::HUGEINT + (abs(total_income) * 100)::HUGEINT)
           // nullif((abs(total_income) * 200)::HUGEINT, 0)))::BIGINT / 100 AS share_pct
FROM (SELECT *, sum(income) OVER (PARTITION BY scope) AS total_income FROM totals)
