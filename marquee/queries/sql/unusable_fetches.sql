WITH fetches AS (
    SELECT 'index_pages' AS kind, *, page_id IN (SELECT page_id FROM {{extract_week_links}}) AS usable FROM index_pages
    UNION ALL
    SELECT 'chart_pages', *, page_id IN (SELECT page_id FROM {{extract_chart_rows}}) FROM chart_pages
    UNION ALL
    SELECT 'release_pages', *, page_id IN (SELECT page_id FROM {{extract_release_pages}}) FROM release_pages
    UNION ALL
    SELECT 'title_pages', *, page_id IN (SELECT page_id FROM {{extract_title_pages}}) FROM title_pages
    UNION ALL
    SELECT 'credit_pages', *,
           page_id IN (SELECT page_id FROM {{extract_credits}} WHERE position > 0 OR name IS NOT NULL)
    FROM credit_pages)
SELECT kind, url, page_id, if(html IS NULL, 'failed', 'empty') AS problem, count(*) OVER address AS n_fetches,
       max(page_id) FILTER (usable) OVER address AS last_usable_page_id
FROM fetches WINDOW address AS (PARTITION BY kind, url)
QUALIFY page_id = max(page_id) OVER address AND NOT usable
