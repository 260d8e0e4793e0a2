WITH failures AS (
    SELECT 'chart' AS feed, item_id, unnest(unreadable) AS field, release_id, to_json(raw) AS item
    FROM {{shared/checked_chart_items}}
    UNION ALL
    SELECT 'release', item_id, unnest(unreadable), release_id, to_json(raw)
    FROM {{shared/checked_release_items}})
SELECT feed, item_id, field, release_id, item->>field AS raw_value,
       if(raw_value IS NULL, 'missing', 'unreadable') AS reason
FROM failures
