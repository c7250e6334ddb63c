-- Bucket and key from the inner notification document of every audit record.
WITH b AS (
  SELECT EventId, CASE WHEN json_valid(CloudTrailEvent) THEN json_extract_string(CloudTrailEvent, '$.requestParameters.eventPayload.eventBody') END AS body
  FROM audit_events
)
SELECT EventId,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.detail.bucket.name') END AS bucket_name,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.detail.object.key') END AS object_key
FROM b
