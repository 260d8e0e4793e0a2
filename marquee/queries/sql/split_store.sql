SELECT doc_id, release_id, year, week, takings, if(asof_year IS NULL, d.title, r.title) AS title,
       r.total_domestic, director_name, asof_year, asof_week
FROM week_docs d LEFT JOIN {{shared/release_table}} r USING (release_id)
