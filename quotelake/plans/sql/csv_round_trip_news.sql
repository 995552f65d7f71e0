SELECT * EXCLUDE (id, created_at, updated_at) FROM news
