-- The kept United Kingdom lines with their exact line total.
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
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       file_bucket, file_key, TotalPrice FROM kept
