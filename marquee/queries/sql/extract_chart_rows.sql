WITH pages AS (SELECT page_id, url, {{shared/visible_html}} AS body FROM chart_pages),
lines AS (
    SELECT page_id, url,
           list_transform(regexp_extract_all(body, '(?s)<h1.*?</h1>'), lambda part: {{shared/text_nodes}})[1][1] AS heading,
           regexp_extract_all(body, '(?s)<tr.*?</tr>')[2:] AS trs
    FROM pages),
numbered AS (SELECT * EXCLUDE (trs), generate_subscripts(trs, 1)::INT AS row_no, unnest(trs) AS part FROM lines),
found AS (
    SELECT *, {{shared/text_nodes}} AS nodes, string_split({{shared/first_href}}, '/')[3] AS release_id FROM numbered),
repaired AS (
    SELECT *, if(nodes[4][1] IN ('$', '€'), nodes, nodes[:2] || [nodes[3] || ' ' || nodes[4]] || nodes[5:]) AS n
    FROM found)
SELECT page_id, row_no, release_id, string_split(string_split(url, '/')[5], 'W')[1] AS year,
       right(heading, 2) AS week, n[1] AS rank, n[2] AS rank_last_week, n[3] AS title, n[4] AS takings,
       n[5] AS takings_diff_pct, n[6] AS screens, n[7] AS screens_diff, n[9] AS takings_cumul,
       n[10] AS n_weeks, n[11] AS distributor
FROM repaired WHERE len(n) >= 11 AND release_id <> ''
