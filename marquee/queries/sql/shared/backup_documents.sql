-- The valid backup lines. Types are checked down to the top-level keys.
WITH objects AS (
    SELECT line_id, backup_id, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM backup_lines)
SELECT line_id, backup_id,
       TRY_CAST(j->>'doc_id' AS BIGINT) AS doc_id, j->>'release_id' AS release_id,
       TRY_CAST(j->>'year' AS INT) AS year, TRY_CAST(j->>'week' AS INT) AS week, j->>'title' AS title,
       TRY_CAST(j->>'takings' AS BIGINT) AS takings,
       TRY_CAST(j->>'takings_cumul' AS BIGINT) AS takings_cumul,
       TRY_CAST(j->>'total_domestic' AS BIGINT) AS total_domestic,
       from_json(j->'genres', '["VARCHAR"]') AS genres,
       coalesce(json_type(j, '$.director') = 'OBJECT', false) AS enriched,
       if(json_type(j, '$.full_cast') = 'ARRAY', json_array_length(j, '$.full_cast')::INT, NULL) AS n_cast
FROM objects
WHERE json_type(j) = 'OBJECT' AND NOT EXISTS (
    SELECT 1
    FROM (SELECT unnest(keys) AS key, required, types, bits FROM (VALUES
        (['doc_id', 'takings', 'takings_cumul'], true, ['BIGINT', 'UBIGINT'], 64),
        (['total_domestic', 'total_world'], false, ['BIGINT', 'UBIGINT'], 64),
        (['year', 'week', 'rank', 'n_weeks'], true, ['BIGINT', 'UBIGINT'], 32),
        (['rank_last_week', 'screens', 'screens_diff', 'running_time'], false, ['BIGINT', 'UBIGINT'], 32),
        (['takings_diff_pct', 'rating'], false, ['BIGINT', 'UBIGINT', 'DOUBLE'], 0),
        (['release_id', 'week_year'], true, ['VARCHAR'], 0),
        (['distributor', 'title', 'release_date', 'budget', 'country_origin', 'summary', 'poster'],
         false, ['VARCHAR'], 0),
        (['genres', 'full_cast', 'main_cast'], false, ['ARRAY'], 0),
        (['director'], false, ['OBJECT'], 0)) AS rules(keys, required, types, bits))
    WHERE CASE
        WHEN coalesce(json_type(j, '$.' || key), 'NULL') = 'NULL' THEN required
        WHEN key = 'rating' AND (j->>key) = 'NaN' THEN false
        WHEN NOT list_contains(types, json_type(j, '$.' || key)) THEN true
        WHEN bits = 32 THEN TRY_CAST(j->>key AS INT) IS NULL
        WHEN bits = 64 THEN TRY_CAST(j->>key AS BIGINT) IS NULL
    END)
