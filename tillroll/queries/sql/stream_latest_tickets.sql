SELECT ticket_id, seq, client, mall, date_raw, coalesce(len(items), 0) AS item_count,
       coalesce(list_sum([item.amount FOR item IN items]), 0) AS amount,
       count(DISTINCT seq) OVER (PARTITION BY ticket_id) AS versions
FROM tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seq DESC) = 1
