SELECT service, schema_name, track, status, local_version FROM {{local_schemas}}
