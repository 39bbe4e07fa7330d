WITH documents AS {{documents}}
SELECT file_id, doc_no, generate_subscripts(items, 1) AS item_no, broken, ticket_id, mall,
       date_raw, client, unnest(items, max_depth := 2)
FROM documents
UNION ALL
SELECT file_id, doc_no, 0, broken, ticket_id, mall, date_raw, client, NULL, NULL, NULL
FROM documents
WHERE coalesce(len(items), 0) = 0
