SELECT seq, ticket_id, coalesce([item FOR item IN items IF {{is_real_item}}], []) AS items
FROM tickets
