WITH lines AS (
    SELECT *, {end_date: end_date, window_days: window_days} AS scope
    FROM {{lines}}
    JOIN (SELECT DISTINCT end_date, window_days FROM {{requests}})
        ON purchase_date <= end_date AND end_date - purchase_date < window_days)
SELECT scope.end_date, scope.window_days, section, name, rank, metric, share_pct
FROM {{rankings}}
