-- Every landed line; doc is null unless the line is a JSON object.
SELECT *,
       regexp_matches(line_text, '^\s*(#|$)') AS skipped,
       CASE WHEN json_type(TRY_CAST(line_text AS JSON)) = 'OBJECT'
            THEN TRY_CAST(line_text AS JSON) END AS doc
FROM landing_lines
