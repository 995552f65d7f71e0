-- Without the digest.
SELECT service, schema_name, track, local_version, fetched_at
FROM {{local_schemas}}
WHERE status <> 'unreadable'
