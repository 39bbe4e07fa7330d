SELECT name, rank, metric, income, share_pct FROM {{report_rankings}} WHERE section = 'income'
