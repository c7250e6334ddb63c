-- Landed files missing from the lines, the notifications or the audit log.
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
landed AS (SELECT file_bucket AS bucket_name, file_key AS object_key, count(*) AS lines FROM retail_lines GROUP BY ALL),
notified AS (
  SELECT detail.bucket.name AS bucket_name, detail.object.key AS object_key, min(time) AS first_seen
  FROM object_events WHERE source = 'aws.s3' AND detail_type = 'Object Created' GROUP BY ALL
),
logged AS (SELECT bucket_name, object_key, min(timestamp) AS first_logged FROM notify GROUP BY ALL)
SELECT bucket_name, object_key, coalesce(lines, 0) AS lines, first_seen, first_logged
FROM landed FULL JOIN notified USING (bucket_name, object_key) FULL JOIN logged USING (bucket_name, object_key)
WHERE bucket_name = 'raw-retail-landing-k7q2' AND starts_with(object_key, 'csv/')
  AND (lines IS NULL OR first_seen IS NULL OR first_logged IS NULL)
