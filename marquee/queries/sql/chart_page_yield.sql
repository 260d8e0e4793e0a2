WITH pages AS (SELECT page_id, {{shared/visible_html}} AS body FROM chart_pages WHERE html IS NOT NULL),
items AS (SELECT page_id, count(*) AS n_items FROM {{extract_chart_rows}} GROUP BY page_id)
SELECT page_id,
       list_transform(regexp_extract_all(body, '(?s)<h1.*?</h1>'), lambda part: {{shared/text_nodes}})[1][1] AS heading,
       len(regexp_extract_all(body, '(?s)<tr.*?</tr>')[2:]) AS n_rows, coalesce(n_items, 0) AS n_items
FROM pages LEFT JOIN items USING (page_id)
