SELECT DISTINCT client, ticket_id, name FROM purchase_history WHERE units > 0
