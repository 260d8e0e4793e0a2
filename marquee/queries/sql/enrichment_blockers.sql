WITH release_items AS {{shared/page_items}},
films AS (SELECT release_id, arg_max(title_id, page_id) AS title_id FROM {{extract_release_pages}} GROUP BY ALL)
SELECT release_id, title_id,
       CASE WHEN title_id IS NULL THEN 'no_release_page'
            WHEN title_id NOT IN (SELECT title_id FROM {{extract_title_pages}}) THEN 'no_title_page'
            WHEN unreadable IS NULL THEN 'no_credits_page'
            WHEN len(unreadable) > 0 THEN 'invalid_item' END AS blocker,
       nullif(unreadable, []) AS unreadable_fields
FROM {{missing_enrichment}} LEFT JOIN films USING (release_id)
LEFT JOIN {{shared/checked_release_items}} USING (release_id)
