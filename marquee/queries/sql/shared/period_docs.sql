SELECT year AS period, * FROM week_docs WHERE year >= 2007
UNION ALL
SELECT 0, * FROM week_docs WHERE year > 0
