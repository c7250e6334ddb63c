-- Every NotifyEvent record unpacked into notification id, bucket and key.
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
)
SELECT EventId, timestamp, event_id, bucket_name, object_key FROM notify
