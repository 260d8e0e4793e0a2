WITH items AS (
    SELECT *, (title, rating, total_domestic, total_world) AS tracked
    FROM {{shared/checked_release_items}} WHERE len(unreadable) = 0),
changes AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY release_id ORDER BY fetched_at, item_id) AS differs
    FROM items),
numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY release_id ORDER BY fetched_at, item_id)::INT AS version FROM changes),
versions AS (
    SELECT release_id, version, title, rating, total_domestic, total_world, count(*) AS n_items,
           min(fetched_at) AS valid_from
    FROM numbered GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY release_id ORDER BY version) AS valid_to FROM versions
