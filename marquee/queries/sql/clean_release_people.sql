WITH named AS (SELECT item_id, list_filter(full_cast, lambda p: p.name IS NOT NULL) AS people FROM release_items)
SELECT item_id, 'director' AS section, 1 AS position, rtrim(ltrim(director.name, ' '), chr(10)) AS name,
       director.director_id AS person_id, NULL AS role, NULL AS img_link
FROM release_items
UNION ALL
SELECT item_id, 'full_cast', position, rtrim(ltrim(p.name, ' '), chr(10)), p.actor_id, p.role,
       coalesce(string_split(p.img_link, 'V1')[1] || 'V1.png', 'https://img.example/none.png')
FROM (SELECT item_id, generate_subscripts(people, 1)::INT AS position, unnest(people) AS p FROM named)
UNION ALL
SELECT item_id, 'main_cast', position, p.name, p.actor_id, NULL,
       coalesce(string_split(p.img_link, 'V1')[1] || 'V1.png', 'https://img.example/none.png')
FROM (SELECT item_id, generate_subscripts(main_cast, 1)::INT AS position, unnest(main_cast) AS p FROM release_items)
