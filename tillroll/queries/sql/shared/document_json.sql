-- One row per dump document, found line by line, with its JSON if it has any.
WITH text_lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id, string_split(body, chr(10)) AS parts FROM ticket_dump)),
numbered AS (
    SELECT *, rtrim(line, ' ' || chr(13)) AS bare,
           count_if(bare IN ('{', '[{')) OVER (PARTITION BY file_id ORDER BY line_no) AS doc_no
    FROM text_lines),
closed AS (
    SELECT *, min(line_no) FILTER (bare IN ('}', '}]'))
                  OVER (PARTITION BY file_id, doc_no) AS closing
    FROM numbered
    WHERE doc_no > 0),
marked AS (
    SELECT file_id, doc_no::BIGINT AS doc_no,
           regexp_replace(
               ltrim(string_agg(line, chr(10) ORDER BY line_no) FILTER (line_no < closing), '['),
               '("(?:[^"\\\n]|\\.)*")|Number(?:Int|Long)\("?(-?\d+)"?\)'
                   || '|ISODate\(("[^"\n]*")\)|(None)',
               '\1\2\3' || chr(1) || '\4' || chr(2), 'g') || '}' AS text
    FROM closed
    GROUP BY file_id, doc_no)
SELECT file_id, doc_no,
       try_cast(replace(replace(text, chr(1) || 'None' || chr(2), 'null'), chr(1) || chr(2), '')
                AS JSON) AS json
FROM marked
