WITH entries AS {{shared/search_entries}},
missed AS (
    SELECT DISTINCT route, argument FROM page_requests WHERE regexp_full_match(argument, '[\pL\pM\pN '',-]{4,64}')
    EXCEPT
    SELECT route, argument FROM (SELECT DISTINCT route, argument FROM page_requests) JOIN entries USING (route)
    WHERE regexp_matches(label, regexp_escape(argument), 'i')),
slips AS (
    SELECT route, argument,
           string_agg(concat(argument[:i - 1], '(.', argument[i:], '|.?', argument[i + 1:], '|',
                             argument[i + 1], argument[i], argument[i + 2:], ')'), '|') AS pattern
    FROM missed, unnest(generate_series(1, length(argument))) AS places(i) GROUP BY route, argument)
SELECT route, argument,
       row_number() OVER (PARTITION BY route, argument
                          ORDER BY abs(length(label) - length(argument)), label, page_key NULLS FIRST) AS position,
       page_key, label
FROM slips JOIN entries USING (route)
WHERE regexp_matches(label, pattern, 'is')
QUALIFY position <= 5
