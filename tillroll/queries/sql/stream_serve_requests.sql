SELECT request_id, coalesce(rank, 0) AS rank,
       CASE WHEN features IS NULL THEN 'unknown_client' ELSE 'ok' END AS status,
       item_id, name, score
FROM run_requests
LEFT JOIN {{client_vectors}} USING (client)
LEFT JOIN {{named_suggestions}} USING (client)
