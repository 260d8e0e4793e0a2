SELECT 'https://charts.example/weekend/by-year/' || year || '/?area=FR' AS url, 'index' AS kind, year::INT AS year,
       NULL AS release_id
FROM (SELECT unnest(generate_series(coalesce(max(d.year), 2007), 2023)) AS year FROM week_docs d)
UNION ALL
SELECT 'https://charts.example/release/' || release_id || '/weekend/', 'release', NULL, release_id
FROM {{missing_enrichment}}
