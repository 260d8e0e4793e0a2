WITH backed_up AS (
    SELECT line_id, backup_id, doc_id, to_json(from_json(line, '{
        "doc_id": "BIGINT", "release_id": "TEXT", "year": "INT", "week": "INT", "week_year": "TEXT",
        "rank": "INT", "rank_last_week": "INT", "takings": "BIGINT", "takings_diff_pct": "DOUBLE",
        "takings_cumul": "BIGINT", "screens": "INT", "screens_diff": "INT", "n_weeks": "INT",
        "distributor": "TEXT", "title": "TEXT", "rating": "DOUBLE", "release_date": "TEXT",
        "running_time": "INT", "genres": ["TEXT"], "total_domestic": "BIGINT", "total_world": "BIGINT",
        "budget": "TEXT", "country_origin": "TEXT", "summary": "TEXT", "poster": "TEXT",
        "director": {"name": "TEXT", "director_id": "TEXT"},
        "full_cast": [{"name": "TEXT", "actor_id": "TEXT", "role": "TEXT", "img_link": "TEXT"}],
        "main_cast": [{"name": "TEXT", "actor_id": "TEXT", "img_link": "TEXT"}]}')) AS theirs
    FROM {{shared/backup_documents}} JOIN backup_lines USING (line_id, backup_id))
SELECT line_id, backup_id, doc_id, release_id,
       list_filter(json_keys(theirs), lambda key: (theirs->>key) IS DISTINCT FROM (ours->>key)) AS differing_columns
FROM backed_up JOIN (SELECT doc_id, release_id, to_json(week_docs) AS ours FROM week_docs) USING (doc_id)
WHERE len(differing_columns) > 0
