-- Tickets with the day as written, null unless date_raw starts with a valid yyyy-MM-dd.
SELECT *,
       CASE WHEN regexp_matches(date_raw, '^\d{4}-\d{2}-\d{2}')
            THEN try_cast(date_raw[:10] AS DATE) END AS purchase_date
FROM tickets
