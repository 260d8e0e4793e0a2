-- Types the rows of a relation named raw_charts, which the including query defines.
-- `unreadable` lists the fields that make a row invalid.
WITH texts AS (
    SELECT raw_charts AS raw,
           regexp_replace(split_part(takings, ' ', 1), '[$€,]', '', 'g') AS takings_digits,
           regexp_replace(split_part(takings_cumul, ' ', 1), '[$€,]', '', 'g') AS cumul_digits,
           '^ *([+-]?[0-9]+) *$' AS whole
    FROM raw_charts),
amounts AS (
    SELECT *, TRY_CAST(regexp_extract(takings_digits, whole, 1) AS BIGINT) AS takings_amount,
           TRY_CAST(regexp_extract(cumul_digits, whole, 1) AS BIGINT) AS cumul_amount
    FROM texts),
typed AS (
    SELECT raw, raw.release_id,
           TRY_CAST(regexp_extract(raw.year, whole, 1) AS INT) AS year,
           TRY_CAST(regexp_extract(raw.week, whole, 1) AS INT) AS week,
           raw.week || ' - ' || raw.year AS week_year,
           if(raw.rank = '-', 0, TRY_CAST(regexp_extract(raw.rank, whole, 1) AS INT)) AS rank,
           TRY_CAST(regexp_extract(replace(raw.rank_last_week, ',', ''), whole, 1) AS INT) AS rank_last_week,
           raw.title,
           if(raw.takings LIKE '€%', TRY_CAST(trunc(takings_amount * 1.13::DOUBLE) AS BIGINT),
              takings_amount) AS takings,
           TRY_CAST(regexp_extract(replace(raw.takings_diff_pct, ',', ''),
                                   '^ *([+-]?[0-9]+(\.[0-9]+)?) *%*$', 1) AS DOUBLE) AS takings_diff_pct,
           if(raw.takings_cumul LIKE '€%', TRY_CAST(trunc(cumul_amount * 1.13::DOUBLE) AS BIGINT),
              cumul_amount) AS takings_cumul,
           TRY_CAST(regexp_extract(replace(raw.screens, ',', ''), whole, 1) AS INT) AS screens,
           TRY_CAST(regexp_extract(replace(raw.screens_diff, ',', ''), whole, 1) AS INT) AS screens_diff,
           TRY_CAST(regexp_extract(raw.n_weeks, whole, 1) AS INT) AS n_weeks,
           if(raw.distributor = '-', 'Inconnu', raw.distributor) AS distributor
    FROM amounts)
SELECT *, list_filter([
           if(year IS NULL, 'year', NULL),
           if(week IS NULL, 'week', NULL),
           if(n_weeks IS NULL, 'n_weeks', NULL),
           if(rank IS NULL, 'rank', NULL),
           if(rank_last_week IS NULL AND raw.rank_last_week <> '-', 'rank_last_week', NULL),
           if(screens IS NULL AND raw.screens <> '-', 'screens', NULL),
           if(screens_diff IS NULL AND raw.screens_diff <> '-', 'screens_diff', NULL),
           if(takings_diff_pct IS NULL AND raw.takings_diff_pct <> '-', 'takings_diff_pct', NULL),
           if(takings IS NULL, 'takings', NULL),
           if(takings_cumul IS NULL, 'takings_cumul', NULL)],
           lambda field: field IS NOT NULL) AS unreadable
FROM typed
