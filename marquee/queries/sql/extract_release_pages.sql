WITH pages AS (SELECT page_id, url, {{shared/visible_html}} AS body FROM release_pages),
found AS (
    SELECT page_id, string_split(url, '/')[5] AS release_id,
           string_split(list_transform(regexp_extract_all(body, '(?s)["'' ]title-box["'' ].*?</div>'),
                                       lambda part: {{shared/first_href}})[1], '/')[5] AS title_id,
           list_filter(list_transform(regexp_extract_all(body, '(?s)<div[^>]*["'' ]fact["'' ].*?</div>'),
                                      lambda part: {{shared/text_nodes}}), lambda fact: len(fact) >= 2) AS facts,
           list_transform(
               list_transform(
                   regexp_extract_all(regexp_extract(body, '(?s)["'' ]performance["'' ].*?</div></div>'), '(?s)<div.*?</div>'),
                   lambda block: regexp_extract(block, '(?s)["'' ]money["'' ].*?</span>')),
               lambda part: {{shared/text_nodes}}[1]) AS amounts
    FROM pages)
SELECT page_id, release_id, title_id,
       list_filter(facts, lambda f: f[1] = 'Genres')[-1][2] AS genres,
       list_filter(facts, lambda f: f[1] IN ('Release Date', 'Earliest Release Date'))[-1][2] AS release_date,
       list_filter(facts, lambda f: f[1] = 'Running Time')[-1][2] AS running_time,
       amounts[1] AS total_domestic, amounts[3] AS total_world
FROM found WHERE title_id IS NOT NULL
