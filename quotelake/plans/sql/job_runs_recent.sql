SELECT run_id, job_name, provider, status, started_at, completed_at,
       row_number() OVER per_job::INTEGER AS place,
       CASE WHEN row_number() OVER overall <= 50 THEN row_number() OVER overall END::INTEGER
           AS overall_place
FROM {{runs}}
WINDOW per_job AS (PARTITION BY job_name ORDER BY started_at DESC, run_id DESC),
       overall AS (ORDER BY started_at DESC, run_id DESC)
QUALIFY place <= 50
