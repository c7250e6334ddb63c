-- NotifyEvent records of the five minutes up to the latest one.
WITH n AS (SELECT * FROM audit_events WHERE EventName = 'NotifyEvent')
SELECT EventId, timestamp, CloudTrailEvent FROM n
WHERE timestamp BETWEEN (SELECT max(timestamp) FROM n) - INTERVAL 5 MINUTE AND (SELECT max(timestamp) FROM n)
