-- One row per run and recorded notification id; runs without ids give a null id.
WITH runs AS (SELECT DISTINCT * FROM workflow_runs),
run_ids AS (
  SELECT DISTINCT run_id, started_at, trim(unnest(string_split(
    CASE WHEN length(event_ids) >= 2 THEN substr(event_ids, 2, length(event_ids) - 2) ELSE '' END, ','))) AS event_id
  FROM runs WHERE event_ids IS NOT NULL
),
good_ids AS (SELECT * FROM run_ids WHERE event_id <> '')
SELECT DISTINCT run_id, event_id FROM good_ids
UNION ALL
SELECT DISTINCT run_id, NULL FROM runs WHERE run_id NOT IN (SELECT run_id FROM good_ids)
