-- For vectors of one length that is a multiple of 16.
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
components AS (
    SELECT vec_id, place // (len(embedding) // 16) AS part, place, floor(256 * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM vectors, unnest(range(len(embedding))) AS places(place)),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM vectors QUALIFY entry < 64),
codebooks(step, part, entry, place, y) AS (
    SELECT 0, part, entry, place, x FROM components JOIN seeds USING (vec_id)
    UNION ALL (
        WITH nearest AS (
            SELECT vec_id, part, entry FROM components JOIN codebooks USING (part, place) GROUP BY vec_id, part, entry
            QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY sum((x - y) * (x - y)), entry) = 1),
        means AS (
            SELECT entry, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM components JOIN nearest USING (vec_id, part) GROUP BY entry, place)
        SELECT step + 1, part, entry, place, coalesce(mean, y)
        FROM codebooks LEFT JOIN means USING (entry, place) WHERE step < 2)),
trained AS (FROM codebooks WHERE step = 2),
assigned AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
    FROM components JOIN trained USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1),
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM trained) AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)
