WITH lines AS (SELECT *, mall AS scope FROM {{lines}})
SELECT scope AS mall, section, name, rank, metric, share_pct FROM {{rankings}}
