SELECT * EXCLUDE (action) FROM {{upsert_release_table}}
