-- Manifest ids of the rfm_workflow name.
SELECT id, written_at FROM workflow_lookup WHERE name = 'rfm_workflow'
