WITH marked AS (
    SELECT file_id,
           regexp_replace(
               body,
               '("(?:[^"\\\n]|\\.)*")|Number(?:Int|Long)\("?(-?\d+)"?\)'
                   || '|ISODate\(("[^"\n]*")\)|(None)',
               '\1\2\3' || chr(1) || '\4' || chr(2), 'g') AS text
    FROM ticket_dump)
SELECT file_id,
       replace(replace(text, chr(1) || 'None' || chr(2), 'null'), chr(1) || chr(2), '') AS body
FROM marked
