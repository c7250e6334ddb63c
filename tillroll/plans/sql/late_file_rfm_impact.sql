-- What each late file changes in the monthly snapshots published before it arrived:
-- the affected customers' snapshots are computed with and without the file's lines.
WITH typed AS (
  SELECT *,
    CASE WHEN isnan(UnitPrice) OR isinf(UnitPrice) THEN NULL
         ELSE CAST(UnitPrice AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
         THEN coalesce(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M:%S'), try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'))
    END AS ts
  FROM retail_lines
),
kept AS (
  SELECT *, CAST(price * Quantity AS DECIMAL(38,4)) AS TotalPrice
  FROM typed
  WHERE Country = 'United Kingdom' AND CustomerID IS NOT NULL AND price * Quantity > 0
),
arrivals AS (
  SELECT detail.bucket.name AS file_bucket, detail.object.key AS file_key, min(time) AS arrival
  FROM object_events WHERE detail_type = 'Object Created' GROUP BY 1, 2
),
late AS (
  SELECT t.file_bucket, t.file_key, any_value(a.arrival) AS arrival
  FROM typed t JOIN arrivals a USING (file_bucket, file_key)
  GROUP BY 1, 2 HAVING any_value(a.arrival) - max(t.ts) > INTERVAL 3 DAY
),
concerned AS (SELECT DISTINCT l.*, k.CustomerID FROM late l JOIN kept k USING (file_bucket, file_key)),
both_ways AS (
  SELECT c.file_bucket, c.file_key, c.arrival, w.less, k.InvoiceNo, k.CustomerID, min(k.ts) AS ts, sum(k.TotalPrice) AS total
  FROM concerned c JOIN kept k USING (CustomerID), (VALUES (false), (true)) w(less)
  WHERE NOT w.less OR k.file_bucket <> c.file_bucket OR k.file_key <> c.file_key
  GROUP BY ALL
),
days AS (SELECT CAST(unnest(generate_series(DATE '2022-02-01', DATE '2024-07-01', INTERVAL 1 MONTH)) AS DATE) AS as_of),
snaps AS (
  SELECT file_bucket, file_key, CustomerID, as_of, less, sum(total) AS m, count(InvoiceNo) AS f, max(CAST(ts AS DATE)) AS r
  FROM both_ways JOIN days ON as_of <= arrival AND CAST(ts AS DATE) < as_of GROUP BY ALL
),
diffs AS (
  SELECT a.file_bucket, a.file_key, a.CustomerID, a.as_of, a.m - coalesce(b.m, 0) AS money
  FROM (SELECT * FROM snaps WHERE NOT less) a LEFT JOIN (SELECT * FROM snaps WHERE less) b
    USING (file_bucket, file_key, CustomerID, as_of)
  WHERE b.m IS NULL OR a.m <> b.m OR a.f <> b.f OR a.r <> b.r
)
SELECT l.file_bucket, l.file_key, count(DISTINCT d.as_of) AS snapshots, count(DISTINCT d.CustomerID) AS customers,
       CAST(coalesce(sum(d.money) FILTER (d.as_of = (SELECT max(as_of) FROM days WHERE as_of <= l.arrival)), 0) AS DECIMAL(38,4)) AS monetary_change
FROM late l LEFT JOIN diffs d USING (file_bucket, file_key) GROUP BY 1, 2
