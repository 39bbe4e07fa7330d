-- Each seq once, if it has a time of sale and arrived within 48 hours of it.
SELECT DISTINCT seq, client, mall,
       coalesce(list_sum([item.amount FOR item IN items]), 0) AS amount,
       try_strptime(date_raw, '%Y-%m-%dT%H:%M:%S.%g%z') AS sold_at
FROM tickets
WHERE regexp_full_match(date_raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}')
  AND try_cast(date_raw[:10] AS DATE) IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(sold_at) <= 48 * 3600000000
