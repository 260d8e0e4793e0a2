WITH raw_charts AS (FROM chart_items)
SELECT raw.item_id, raw.fetched_at, * FROM {{shared/chart_fields}}
