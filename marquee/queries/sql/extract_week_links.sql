WITH pages AS (SELECT page_id, {{shared/visible_html}} AS body FROM index_pages),
cells AS (
    SELECT page_id,
           list_transform(regexp_extract_all(body, '(?s)<h1.*?</h1>'), lambda part: {{shared/text_nodes}})[1][1] AS heading,
           list_filter(
               list_transform(
                   list_filter(regexp_extract_all(body, '(?s)<td.*?</td>'),
                               lambda td: regexp_matches(td, '^[^>]*["'' ]left["'' ]')
                                          AND regexp_matches(td, '^[^>]*["'' ]interval["'' ]')),
                   lambda part: {{shared/first_href}}),
               lambda href: regexp_full_match(string_split(href, '/')[3], '[0-9]{4}W[0-9]{1,2}')) AS links
    FROM pages),
kept AS (SELECT page_id, heading, generate_subscripts(links, 1)::INT AS position, unnest(links) AS link FROM cells)
SELECT page_id, position, string_split(heading, ' ')[-1] AS page_year, link,
       string_split(link, '/')[3][:4]::INT AS year, string_split(link, '/')[3][6:]::INT AS week
FROM kept
