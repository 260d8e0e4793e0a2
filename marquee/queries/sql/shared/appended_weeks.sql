-- The stored documents and the valid chart items, numbered after them.
FROM main.week_docs
UNION ALL BY NAME
SELECT (SELECT coalesce(max(doc_id), 0) FROM main.week_docs) + row_number() OVER (ORDER BY item_id) AS doc_id,
       * EXCLUDE (item_id)
FROM {{clean_chart_items}}
