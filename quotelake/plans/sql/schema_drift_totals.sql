SELECT service, track, count(*) AS total_schemas, count(*) FILTER (status = 'synced') AS synced,
       count(*) FILTER (status = 'drift') AS drifted,
       count(*) FILTER (status = 'missing_in_registry') AS missing,
       count(*) FILTER (status = 'unreadable') AS unreadable, drifted = 0 AS passed
FROM {{local_schemas}}
GROUP BY service, track
