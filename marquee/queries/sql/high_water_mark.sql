SELECT coalesce(max([d.year, d.week])[1], 0) AS year, coalesce(max([d.year, d.week])[2], 0) AS week FROM week_docs d
