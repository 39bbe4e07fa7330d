WITH ordered AS (
    SELECT name, row_number() OVER falling AS place, income,
           sum(greatest(income, 0)) OVER falling AS running_income,
           sum(greatest(income, 0)) OVER () AS whole
    FROM (SELECT name, sum(amount) AS income FROM purchase_history GROUP BY name)
    WINDOW falling AS (ORDER BY income DESC, name))
SELECT * EXCLUDE (whole), running_income::DOUBLE / nullif(whole, 0)::DOUBLE AS running_share,
       CASE WHEN income <= 0 THEN 'C'
            WHEN (running_income - income) * 100 < whole * 80 THEN 'A'
            WHEN (running_income - income) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS band
FROM ordered
