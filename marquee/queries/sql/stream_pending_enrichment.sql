WITH details AS (
    SELECT release_id, max(fetched_at) AS enriched_at
    FROM {{shared/checked_release_items}} WHERE len(unreadable) = 0 GROUP BY release_id)
SELECT release_id, enriched_at, count(*) AS pending_items, min(fetched_at) AS waiting_since
FROM {{shared/checked_chart_items}} LEFT JOIN details USING (release_id)
WHERE len(unreadable) = 0 AND (enriched_at IS NULL OR enriched_at < fetched_at) GROUP BY ALL
