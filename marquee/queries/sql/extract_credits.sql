WITH pages AS (SELECT page_id, url, {{shared/visible_html}} AS body FROM credit_pages WHERE html IS NOT NULL),
sources AS (
    SELECT page_id, url,
           [regexp_extract(body, '(?s)id=["'']director["''][^<]*</h4>\s*(<table.*?</table>)', 1)]
           || flatten(list_transform(regexp_extract_all(body, '(?s)<table[^>]*["'' ]cast-list["'' ].*?</table>'),
                                     lambda listing: regexp_extract_all(listing, '(?s)<tr.*?</tr>'))) AS parts
    FROM pages),
numbered AS (
    SELECT page_id, url, generate_subscripts(parts, 1)::INT - 1 AS position, unnest(parts) AS part FROM sources)
SELECT page_id, position, string_split(url, '/')[5] AS title_id,
       list_transform(regexp_extract_all(
           if(position = 0, part, regexp_extract(part, '(?s)["'' ]photo["'' ].*?</td>(.*?</td>)', 1)),
           '<a[^>]*>([^<]+)', 1), lambda text: {{shared/decoded}})[1] AS name,
       string_split(string_split({{shared/first_href}}, '/')[3], '?')[1] AS person_id,
       list_transform(regexp_extract_all(regexp_extract(part, '(?s)["'' ]character["'' ].*?</td>'),
           '<a[^>]*>([^<]+)', 1), lambda text: {{shared/decoded}})[1] AS role,
       list_transform(regexp_extract_all(part, 'data-late="([^"]*)"', 1), lambda text: {{shared/decoded}})[1] AS img_link
FROM numbered
