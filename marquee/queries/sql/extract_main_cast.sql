WITH pages AS (
    SELECT page_id, url,
           regexp_extract_all({{shared/visible_html}}, '(?s)<div[^>]*["'' ]lead["'' ][^>]*><div.*?</div>.*?</div>') AS leads
    FROM title_pages),
numbered AS (SELECT page_id, url, generate_subscripts(leads, 1)::INT AS position, unnest(leads) AS part FROM pages)
SELECT page_id, position, string_split(url, '/')[5] AS title_id, {{shared/text_nodes}}[1] AS name,
       string_split(string_split({{shared/first_href}}, '/')[3], '?')[1] AS actor_id,
       list_transform(regexp_extract_all(part, '<img[^>]* src="([^"]*)"', 1), lambda text: {{shared/decoded}})[1] AS img_link
FROM numbered
