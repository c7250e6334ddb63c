-- Per monthly snapshot, United Kingdom customers moving from each quintile rfm_code to each other code.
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
invoices AS (
  SELECT InvoiceNo, CustomerID, min(ts) AS InvoiceDate, sum(TotalPrice) AS TotalBill
  FROM kept GROUP BY InvoiceNo, CustomerID
)
,
snaps AS (SELECT CAST(s AS DATE) AS as_of FROM range(DATE '2022-02-01', DATE '2024-07-02', INTERVAL 1 MONTH) t(s)),
snapshot AS (
SELECT s.as_of, i.CustomerID, CAST(sum(i.TotalBill) AS DECIMAL(38,4)) AS Monetary, count(i.InvoiceNo) AS Frequency,
       CAST(s.as_of - max(CAST(i.InvoiceDate AS DATE)) AS INTEGER) AS Recency
FROM snaps s JOIN invoices i ON i.InvoiceDate IS NOT NULL AND CAST(i.InvoiceDate AS DATE) < s.as_of
GROUP BY s.as_of, i.CustomerID
),
scored AS (
  SELECT as_of, CustomerID,
    CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY Recency ASC, CustomerID ASC) AS VARCHAR)
    || CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY Frequency DESC, CustomerID ASC) AS VARCHAR)
    || CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY Monetary DESC, CustomerID ASC) AS VARCHAR) AS rfm_code
  FROM snapshot WHERE Recency IS NOT NULL
),
moves AS (
  SELECT as_of, lag(rfm_code) OVER (PARTITION BY CustomerID ORDER BY as_of) AS from_code, rfm_code AS to_code
  FROM scored
)
SELECT as_of, from_code, to_code, count(*) AS customers
FROM moves WHERE from_code IS DISTINCT FROM to_code GROUP BY as_of, from_code, to_code
