WITH failures AS (
    SELECT entry_id, coordinator_id, ts, greatest(coalesce(attempt, 1), 1) AS attempt,
           regexp_matches(concat(error_type, '|', error_message),
                          'timeout|temporar|deadlock|retry|busy', 'i') AS retryable
    FROM {{writes}}
    WHERE status = 'failure'
)
SELECT entry_id, coordinator_id, attempt, retryable,
       CASE WHEN retryable AND attempt < 5 THEN 'retry' ELSE 'give_up' END AS decision,
       CASE WHEN decision = 'retry' THEN least(50 * 2 ** (attempt - 1), 2000)::INTEGER END
           AS backoff_ms,
       ts + to_milliseconds(backoff_ms) AS retry_at
FROM failures
