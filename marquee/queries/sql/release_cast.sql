SELECT release_id, generate_subscripts(full_cast, 1)::INT AS position, unnest(full_cast, recursive := true)
FROM {{shared/history}} history WHERE history.position = 1
