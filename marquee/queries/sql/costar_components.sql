WITH RECURSIVE members AS (
    SELECT DISTINCT * FROM (SELECT release_id, unnest(full_cast).actor_id AS actor_id FROM week_docs)
    WHERE actor_id IS NOT NULL),
labels(actor_id, component) USING KEY (actor_id) AS (
    SELECT DISTINCT actor_id, actor_id FROM members
    UNION ALL
    SELECT costar.actor_id, min(changed.component)
    FROM labels changed JOIN members own USING (actor_id)
    JOIN members costar ON costar.release_id = own.release_id
    JOIN recurring.labels known ON known.actor_id = costar.actor_id
    WHERE changed.component < known.component GROUP BY costar.actor_id)
SELECT actor_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
