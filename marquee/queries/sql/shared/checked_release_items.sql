-- Typed release items. `unreadable` lists the fields that make an item invalid.
WITH texts AS (
    SELECT release_items AS raw, replace(running_time, ' ', '') AS duration,
           TRY_CAST(regexp_extract(regexp_replace(split_part(total_domestic, ' ', 1), '[$€,]', '', 'g'),
                                   '^[+-]?[0-9]+$') AS BIGINT) AS domestic,
           TRY_CAST(regexp_extract(regexp_replace(split_part(total_world, ' ', 1), '[$€,]', '', 'g'),
                                   '^[+-]?[0-9]+$') AS BIGINT) AS world
    FROM release_items),
typed AS (
    SELECT raw, raw.item_id, raw.fetched_at, raw.release_id, raw.title,
           TRY_CAST(regexp_extract(raw.rating, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS rating,
           raw.release_date,
           CASE WHEN regexp_full_match(duration, '[0-9]{1,4}hr|([0-9]{1,4}hr)?[0-9]{1,4}min')
                THEN 60 * coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)hr', 1) AS INT), 0)
                     + coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)min', 1) AS INT), 0)
           END AS running_time,
           list_filter(string_split(replace(raw.genres, ' ', ''), chr(10)), lambda g: g <> '') AS genres,
           if(raw.total_domestic LIKE '€%', TRY_CAST(trunc(domestic * 1.13::DOUBLE) AS BIGINT),
              domestic) AS total_domestic,
           if(raw.total_world LIKE '€%', TRY_CAST(trunc(world * 1.13::DOUBLE) AS BIGINT),
              world) AS total_world,
           raw.budget, raw.country_origin, raw.summary,
           string_split(raw.poster, 'V1')[1] || 'V1.png' AS poster,
           rtrim(ltrim(raw.director.name, ' '), chr(10)) AS director_name,
           len(list_filter(raw.full_cast, lambda entry: entry.name IS NOT NULL))::INT AS n_cast,
           len(raw.main_cast)::INT AS n_main
    FROM texts)
SELECT *, list_filter([
           if(total_domestic IS NULL, 'total_domestic', NULL),
           if(total_world IS NULL, 'total_world', NULL),
           if(rating IS NULL AND raw.rating IS NOT NULL, 'rating', NULL),
           if(running_time IS NULL AND raw.running_time IS NOT NULL, 'running_time', NULL)],
           lambda field: field IS NOT NULL) AS unreadable
FROM typed
