WITH amounts AS (
    SELECT *, TRY_CAST(regexp_extract(regexp_replace(split_part(budget, ' ', 1), '[$€,]', '', 'g'),
                                      '^[+-]?[0-9]+$') AS BIGINT) AS amount
    FROM {{shared/release_table}}),
releases AS (
    SELECT coalesce(country_origin, 'Inconnu') AS country_origin, total_world,
           if(budget LIKE '€%', TRY_CAST(trunc(amount * 1.13::DOUBLE) AS BIGINT), amount) AS cost,
           cost > 0 AND total_world IS NOT NULL AS priced
    FROM amounts)
SELECT country_origin, count(*) AS n_releases, count(*) FILTER (priced) AS n_priced,
       count(*) FILTER (priced AND total_world / cost >= 1) AS n_recouped,
       coalesce(sum(cost) FILTER (priced), 0)::BIGINT AS budget_sum,
       coalesce(sum(total_world) FILTER (priced), 0)::BIGINT AS world_sum,
       median(total_world / cost) FILTER (priced) AS median_return
FROM releases GROUP BY country_origin
