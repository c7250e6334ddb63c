-- Runs per workflow and day: started, succeeded, past the alert, and begun while an earlier one was open.
WITH runs AS (
  SELECT DISTINCT ON (run_id) *, coalesce(completed_at, started_at + INTERVAL 180 MINUTE) AS run_end FROM workflow_runs
),
marked AS (
  SELECT *, max(run_end) OVER (PARTITION BY name ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_until
  FROM runs
)
SELECT name, CAST(started_at AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (run_end > started_at + INTERVAL 3 MINUTE) AS delayed,
       count(*) FILTER (open_until > started_at) AS overlapping
FROM marked GROUP BY ALL
