SELECT row_number() OVER (
           ORDER BY list_position(['popularity', 'units', 'total', 'income'], section), rank, name
       ) AS line_no, *
FROM (SELECT section, rank, name, metric, income, share_pct FROM {{report_rankings}}
      UNION ALL
      SELECT 'total', NULL, NULL, coalesce(sum(amount), 0), coalesce(sum(amount), 0), NULL
      FROM {{report_lines}})
