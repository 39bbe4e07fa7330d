-- The purchase lines of each ticket's latest version.
SELECT * FROM {{lines_without_retries}}
WHERE seq IN (SELECT max(seq) FROM tickets GROUP BY ticket_id)
