-- The pages as raw items. Only the names of the casts are filled in.
WITH releases AS (
    SELECT * FROM {{extract_release_pages}} WHERE release_id IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY release_id)),
titles AS (
    SELECT * FROM {{extract_title_pages}} QUALIFY page_id = max(page_id) OVER (PARTITION BY title_id)),
leads AS (SELECT page_id, list({'name': name}) AS main_cast FROM {{extract_main_cast}} GROUP BY page_id),
credits AS (
    SELECT title_id,
           any_value({'name': name, 'director_id': person_id}) FILTER (position = 0) AS director,
           coalesce(list({'name': name}) FILTER (position > 0), []) AS full_cast
    FROM {{extract_credits}} GROUP BY title_id, page_id
    QUALIFY page_id = max(page_id) OVER (PARTITION BY title_id))
SELECT releases.page_id AS item_id, NULL AS fetched_at, releases.* EXCLUDE (page_id),
       titles.* EXCLUDE (page_id, title_id), director, full_cast, coalesce(main_cast, []) AS main_cast
FROM releases JOIN titles USING (title_id) JOIN credits USING (title_id)
LEFT JOIN leads ON leads.page_id = titles.page_id
