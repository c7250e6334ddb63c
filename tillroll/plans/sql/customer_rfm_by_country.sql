-- RFM per customer and country spelling, as of 2024-07-01.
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
  WHERE CustomerID IS NOT NULL AND price * Quantity > 0
),
invoices AS (
  SELECT Country, InvoiceNo, CustomerID, min(ts) AS InvoiceDate, sum(TotalPrice) AS TotalBill
  FROM kept GROUP BY Country, InvoiceNo, CustomerID
)
SELECT Country, CustomerID, CAST(sum(TotalBill) AS DECIMAL(38,4)) AS Monetary, count(InvoiceNo) AS Frequency,
       CAST(DATE '2024-07-01' - max(CAST(InvoiceDate AS DATE)) AS INTEGER) AS Recency
FROM invoices GROUP BY Country, CustomerID
