SELECT seq, ticket_id, mall, date_raw, client FROM tickets WHERE client IS NOT NULL
