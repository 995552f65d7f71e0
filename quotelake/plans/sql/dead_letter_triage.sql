WITH records AS (
    SELECT CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> 'error' ELSE '' END
               AS error_text,
           CASE WHEN json_type(doc, '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN (doc ->> 'ts')::DOUBLE ELSE 0 END AS epoch,
           coalesce(json_array_length(doc, '$.items'), 0) AS items
    FROM {{landed}}
    WHERE kind = 'dead_letter' AND doc IS NOT NULL
)
SELECT error_text,
       regexp_matches(error_text, 'timeout|temporar|deadlock|retry|busy', 'i') AS retryable,
       count(*) AS record_count, sum(items)::BIGINT AS item_count,
       min(epoch) AS first_epoch, max(epoch) AS last_epoch
FROM records
GROUP BY error_text
