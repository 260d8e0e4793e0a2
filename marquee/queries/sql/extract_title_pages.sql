WITH pages AS (
    SELECT page_id, url, {{shared/visible_html}} AS body,
           regexp_extract(html, '(?s)<script type=["'']application/ld\+json["'']>(.*?)</script>', 1) AS script
    FROM title_pages),
films AS (SELECT *, CASE WHEN json_valid(script) THEN script::JSON END AS film FROM pages)
SELECT page_id, string_split(url, '/')[5] AS title_id,
       list_transform(regexp_extract_all(body, '(?s)<h1.*?</h1>'), lambda part: {{shared/text_nodes}})[1][1] AS title,
       list_transform(regexp_extract_all(body, '(?s)<span[^>]*["'' ]score["'' ].*?</span>'),
                      lambda part: {{shared/text_nodes}})[1][1] AS rating,
       if(json_exists(film, '$.description'), film->>'description',
          list_transform(regexp_extract_all(body, '<meta name="description" content="([^"]*)"', 1),
                         lambda text: {{shared/decoded}})[1]) AS summary,
       list_transform(regexp_extract_all(body, '["'' ]poster["'' ][^>]*><img[^>]* src="([^"]*)"', 1),
                      lambda text: {{shared/decoded}})[1] AS poster,
       list_filter(list_transform(regexp_extract_all(body, '(?s)<li[^>]*["'' ]fact["'' ].*?</li>'),
                                  lambda part: {{shared/text_nodes}}),
                   lambda f: f[1] = 'Country of origin')[-1][2] AS country_origin,
       list_transform(regexp_extract_all(body, '(?s)<li[^>]*["'' ]figure["'' ].*?</li>'),
                      lambda part: {{shared/text_nodes}})[1][2] AS budget
FROM films WHERE json_type(film) = 'OBJECT'
