-- Each returned line with the latest earlier sale of the product to that customer.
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
),
returned AS (
  SELECT row_number() OVER () AS line, * FROM typed
  WHERE Country = 'United Kingdom' AND CustomerID IS NOT NULL AND Quantity < 0 AND price > 0
),
ranked AS (
  SELECT r.line, r.InvoiceNo, r.StockCode, r.CustomerID, r.Quantity, r.ts AS return_ts,
         CAST(-(r.price * r.Quantity) AS DECIMAL(38,4)) AS returned_value, s.InvoiceNo AS sale_invoice, s.ts AS sale_ts,
         row_number() OVER (PARTITION BY r.line ORDER BY s.ts DESC NULLS LAST, s.InvoiceNo DESC NULLS LAST) AS place
  FROM returned r LEFT JOIN (SELECT * FROM kept WHERE Quantity > 0) s
    ON s.CustomerID = r.CustomerID AND s.StockCode = r.StockCode AND s.ts <= r.ts
)
SELECT InvoiceNo, StockCode, CustomerID, Quantity, return_ts, returned_value, sale_invoice, sale_ts
FROM ranked WHERE place = 1
