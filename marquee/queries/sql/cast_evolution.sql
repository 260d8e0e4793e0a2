WITH people AS (SELECT DISTINCT actor_id, name FROM {{shared/leads}}),
releases AS (
    SELECT DISTINCT actor_id, people.name, release_id FROM people JOIN {{shared/leads}} USING (actor_id)
    WHERE list_contains(list_transform(main_cast, lambda entry: entry.name), people.name))
SELECT actor_id, name, year, sum(takings)::BIGINT AS takings
FROM releases JOIN {{shared/evolution_values}} USING (release_id) GROUP BY ALL
