SELECT request_id, seq IS NOT NULL AS followed, ticket_id, loaded_at
FROM run_requests AS r
LEFT JOIN tickets AS t
    ON t.client = r.client
   AND epoch_us(loaded_at) - epoch_us(requested_at) BETWEEN 1 AND 168 * 3600000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY loaded_at, seq) = 1
