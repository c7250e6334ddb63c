-- Per workflow name, the earliest written non-null id.
SELECT name, id, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY written_at, id) AS rn FROM workflow_lookup WHERE id IS NOT NULL
) WHERE rn = 1
