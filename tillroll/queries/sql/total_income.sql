SELECT coalesce(sum(amount), 0) AS total_income FROM {{report_lines}}
