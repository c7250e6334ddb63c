-- Files whose newest invoice time is more than three days before the file arrived.
WITH typed AS (
  SELECT *,
    CASE WHEN isnan(UnitPrice) OR isinf(UnitPrice) THEN NULL
         ELSE CAST(UnitPrice AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
         THEN coalesce(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M:%S'), try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'))
    END AS ts
  FROM retail_lines
),
arrivals AS (
  SELECT detail.bucket.name AS file_bucket, detail.object.key AS file_key, min(time) AS arrival
  FROM object_events WHERE detail_type = 'Object Created' GROUP BY 1, 2
),
per_file AS (SELECT file_bucket, file_key, max(ts) AS newest, count(*) AS lines FROM typed GROUP BY 1, 2)
SELECT p.file_key, a.arrival, p.newest, p.lines
FROM per_file p JOIN arrivals a USING (file_bucket, file_key)
WHERE a.arrival - p.newest > INTERVAL 3 DAY
