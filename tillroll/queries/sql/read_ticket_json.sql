WITH elements AS (
    SELECT file_id, unnest(json_transform(
               try_cast(body AS JSON),
               '[{"_id": "VARCHAR", "mall": "VARCHAR", "date": "VARCHAR", "client": "BIGINT",
                  "items": [{"article": "VARCHAR", "quantity": "BIGINT", "total": "VARCHAR"}]}]'
           )) AS t
    FROM ticket_json),
flat AS (
    SELECT *, unnest(CASE WHEN len(t.items) > 0 THEN range(1, len(t.items) + 1) ELSE [0] END)
                  AS item_no
    FROM elements)
SELECT file_id, t._id AS ticket_id, t.mall,
       CASE WHEN regexp_full_match(t.date, '\d{4}-\d{2}-\d{2}')
            THEN try_cast(t.date AS DATE) END AS purchase_date,
       t.client, item_no, t.items[item_no].article AS name, t.items[item_no].quantity AS units,
       try_cast(t.items[item_no].total AS DECIMAL(18,2)) AS amount
FROM flat
