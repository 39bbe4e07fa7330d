SELECT seq, client, {{hash_of_client}} AS client_hash FROM tickets WHERE client IS NOT NULL
