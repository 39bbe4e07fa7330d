-- One row per dump document, typed.
WITH checked AS (
    SELECT *, json IS NULL
           OR coalesce(json_type(json, 'client'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
           OR coalesce(list_max(try_cast([json ->> 'client'] || (json ->> '$.items[*].units')
                                         AS HUGEINT[])), 0) > 9223372036854775807
           OR coalesce(json_type(json, 'items'), 'NULL') NOT IN ('NULL', 'ARRAY')
           OR NOT list_has_all(['NULL', 'OBJECT'], json_type(json, '$.items[*]'))
           OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(json, '$.items[*].units'))
           OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                               json_type(json, '$.items[*].amount')) AS broken
    FROM {{document_json}}),
typed AS (
    SELECT *, json_transform(
                  CASE WHEN NOT broken THEN json END,
                  '{"_id": "VARCHAR", "mall": "VARCHAR", "date": "VARCHAR", "client": "BIGINT",
                    "items": [{"name": "VARCHAR", "units": "BIGINT", "amount": "VARCHAR"}]}') AS t
    FROM checked)
SELECT file_id, doc_no, broken, t._id AS ticket_id, t.mall, t.date AS date_raw, t.client,
       CASE WHEN regexp_matches(t.date, '^\d{4}-\d{2}-\d{2}')
            THEN try_cast(t.date[:10] AS DATE) END AS purchase_date,
       try_cast(t.items AS STRUCT(name VARCHAR, units BIGINT, amount DECIMAL(18,2))[]) AS items
FROM typed
