-- The valid rows of each url's last successful fetch.
WITH raw_charts AS (
    SELECT * FROM {{extract_chart_rows}}
    JOIN (SELECT url, max(page_id) AS page_id FROM chart_pages WHERE html IS NOT NULL GROUP BY url)
    USING (page_id))
SELECT raw.url, raw.row_no, raw.page_id, * EXCLUDE (raw, unreadable)
FROM {{shared/chart_fields}} WHERE len(unreadable) = 0
