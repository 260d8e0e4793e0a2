WITH counts AS (
    SELECT backup_id, local_count,
           TRY_CAST(regexp_extract(announced_count, '^[ \t\r\n]*([0-9]{1,18})[ \t\r\n]*$', 1) AS BIGINT) AS announced,
           TRY_CAST(regexp_extract(local_count, '^[ \t\r\n]*([0-9]{1,18})[ \t\r\n]*$', 1) AS BIGINT) AS restored
    FROM backup_files)
SELECT backup_id, announced, restored,
       CASE WHEN local_count IS NULL THEN 'load' WHEN announced > restored THEN 'reload' ELSE 'keep' END AS action
FROM counts
