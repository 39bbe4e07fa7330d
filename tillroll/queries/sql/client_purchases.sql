SELECT *
FROM (SELECT client, seq, ticket_id, purchase_date, mall, item_no, name, units, amount
      FROM {{items}}
      UNION ALL
      SELECT client, seq, ticket_id, purchase_date, mall, 0, NULL, NULL, NULL
      FROM {{tickets_with_day}}
      WHERE coalesce(len(items), 0) = 0)
WHERE client IN (SELECT client FROM run_requests)
