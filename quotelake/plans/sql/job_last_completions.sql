SELECT job_name, status, run_id, completed_at, max_ts,
       CASE WHEN symbols IS NOT NULL THEN coalesce(array_to_string(symbols, ', '), '') END
           AS symbol_list
FROM {{runs}}
QUALIFY row_number() OVER (
    PARTITION BY job_name, status ORDER BY completed_at DESC, run_id DESC
) = 1
