WITH best AS (
    SELECT *, row_number() OVER (PARTITION BY client ORDER BY score DESC, item_id) AS rank
    FROM {{scores}}
    QUALIFY rank <= 5)
SELECT client, rank, item_id, name, score FROM best JOIN {{saved_names}} USING (item_id)
