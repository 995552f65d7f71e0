SELECT service, schema_name AS schema, track, local_version
FROM {{local_schemas}}
WHERE status = 'drift'
