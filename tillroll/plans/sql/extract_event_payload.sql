-- The notification id of every audit record.
SELECT EventId, EventName,
  CASE WHEN json_valid(CloudTrailEvent) THEN json_extract_string(CloudTrailEvent, '$.requestParameters.eventPayload.eventId') END AS event_id
FROM audit_events
