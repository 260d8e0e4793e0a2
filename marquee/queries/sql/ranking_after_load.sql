WITH loaded AS {{shared/loaded_docs}}
SELECT release_id, was.takings AS takings_before, was.position AS position_before, now.takings AS takings_after,
       now.position AS position_after, was.position - now.position AS climbed
FROM (WITH week_docs AS (FROM loaded) FROM {{shared/all_time_ranking}}) now
LEFT JOIN {{shared/all_time_ranking}} was USING (release_id)
