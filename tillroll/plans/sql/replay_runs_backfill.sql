-- RFM per United Kingdom customer, as of 2024-07-01, over the files that successful runs were traced to.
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
runs AS (SELECT DISTINCT * FROM workflow_runs WHERE status = 'SUCCEEDED'),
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
typed AS (
  SELECT *,
    CASE WHEN isnan(UnitPrice) OR isinf(UnitPrice) THEN NULL
         ELSE CAST(UnitPrice AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
         THEN coalesce(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M:%S'), try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'))
    END AS ts
  FROM retail_lines
  WHERE EXISTS (SELECT 1 FROM resolved r
                WHERE r.bucket_name = retail_lines.file_bucket AND r.object_key = retail_lines.file_key)
),
kept AS (
  SELECT *, CAST(price * Quantity AS DECIMAL(38,4)) AS TotalPrice
  FROM typed
  WHERE Country = 'United Kingdom' AND CustomerID IS NOT NULL AND price * Quantity > 0
),
invoices AS (
  SELECT InvoiceNo, CustomerID, min(ts) AS InvoiceDate, sum(TotalPrice) AS TotalBill
  FROM kept GROUP BY InvoiceNo, CustomerID
)
SELECT CustomerID, CAST(sum(TotalBill) AS DECIMAL(38,4)) AS Monetary, count(InvoiceNo) AS Frequency,
       CAST(DATE '2024-07-01' - max(CAST(InvoiceDate AS DATE)) AS INTEGER) AS Recency
FROM invoices GROUP BY CustomerID
