SELECT line_no, well_formed, client, {{hash_of_client}} AS client_hash, item_id, purchases
FROM {{parsed_counts}}
