-- Seconds from a notification's first record to the start of the run naming it.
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
first_logged AS (SELECT event_id, min(timestamp) AS notified FROM notify WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT g.run_id, g.event_id, f.notified, g.started_at,
  CAST(floor(epoch_us(g.started_at) / 1000000.0 - epoch_us(f.notified) / 1000000.0) AS BIGINT) AS delay_seconds
FROM good_ids g JOIN first_logged f USING (event_id)
