WITH texts AS (
    SELECT doc_id, item_id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)),
windows AS (
    SELECT DISTINCT item_id, words[start:start + 9] AS phrase
    FROM (FROM texts WHERE is_item AND len(words) > 0),
         unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)),
passages AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts WHERE NOT is_item)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS position
    FROM (SELECT doc_id, start, length, ahead[:length] AS phrase
          FROM passages JOIN (SELECT DISTINCT len(phrase) AS length FROM windows) ON length <= len(ahead))
    JOIN windows USING (phrase)),
quoted AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, quoted.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN quoted USING (doc_id) WHERE NOT is_item
