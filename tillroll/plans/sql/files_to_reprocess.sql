-- Landed files that no successful run was traced to.
WITH outer_doc AS (
  SELECT EventId, timestamp,
    CASE WHEN json_valid(CloudTrailEvent) THEN json_extract_string(CloudTrailEvent, '$.requestParameters.eventPayload.eventId') END AS event_id,
    CASE WHEN json_valid(CloudTrailEvent) THEN json_extract_string(CloudTrailEvent, '$.requestParameters.eventPayload.eventBody') END AS body
  FROM audit_events WHERE EventName = 'NotifyEvent'
),
notify AS (
  SELECT EventId, timestamp, event_id,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.detail.bucket.name') END AS bucket_name,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.detail.object.key') END AS object_key
  FROM outer_doc
),
runs AS (SELECT DISTINCT * FROM workflow_runs),
run_ids AS (
  SELECT DISTINCT run_id, started_at, trim(unnest(string_split(
    CASE WHEN length(event_ids) >= 2 THEN substr(event_ids, 2, length(event_ids) - 2) ELSE '' END, ','))) AS event_id
  FROM runs WHERE event_ids IS NOT NULL
),
good_ids AS (SELECT * FROM run_ids WHERE event_id <> ''),
candidates AS (SELECT * FROM notify WHERE event_id IS NOT NULL AND bucket_name IS NOT NULL AND object_key IS NOT NULL),
matches AS (
  SELECT r.run_id, n.EventId, n.event_id, n.timestamp, n.bucket_name, n.object_key
  FROM good_ids r JOIN candidates n ON n.event_id = r.event_id
   AND n.timestamp BETWEEN r.started_at - INTERVAL 5 MINUTE AND r.started_at
),
best AS (
  SELECT run_id, bucket_name, object_key FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY timestamp DESC, bucket_name DESC, object_key DESC) AS rn
    FROM matches) WHERE rn = 1
),
resolved AS (
  SELECT r.run_id, b.bucket_name, b.object_key FROM (SELECT DISTINCT run_id FROM runs) r LEFT JOIN best b USING (run_id)
),
landed AS (
  SELECT detail.bucket.name AS bucket_name, detail.object.key AS object_key, min(time) AS first_seen
  FROM object_events
  WHERE source IN ('aws.s3') AND detail_type IN ('Object Created') AND detail.bucket.name IN ('raw-retail-landing-k7q2')
    AND starts_with(detail.object.key, 'csv/')
  GROUP BY 1, 2
),
traced AS (
  SELECT r.bucket_name, r.object_key, count(DISTINCT r.run_id) AS runs,
         max(CASE WHEN s.status = 'SUCCEEDED' THEN 1 ELSE 0 END) AS served
  FROM resolved r JOIN (SELECT DISTINCT run_id, status FROM runs) s USING (run_id)
  WHERE r.object_key IS NOT NULL GROUP BY 1, 2
)
SELECT l.bucket_name, l.object_key, l.first_seen, coalesce(t.runs, 0) AS runs
FROM landed l LEFT JOIN traced t USING (bucket_name, object_key)
WHERE coalesce(t.served, 0) = 0
