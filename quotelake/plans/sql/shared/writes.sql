-- The write attempts, each once.
SELECT DISTINCT * FROM coordinator_log WHERE op = 'write'
