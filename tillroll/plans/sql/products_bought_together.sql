-- Ordered pairs of products that share at least one basket in a hundred.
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
items AS (SELECT DISTINCT InvoiceNo, CustomerID, StockCode FROM kept WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT InvoiceNo, CustomerID FROM items)),
holders AS (SELECT StockCode, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.StockCode AS product, b.StockCode AS also_bought, count(*) AS baskets
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.CustomerID = b.CustomerID AND a.StockCode <> b.StockCode
  GROUP BY 1, 2
)
SELECT product, also_bought, baskets, baskets / p.n::DOUBLE AS confidence,
       baskets::DOUBLE * total.n / (p.n::DOUBLE * o.n) AS lift
FROM pairs JOIN holders p ON p.StockCode = product JOIN holders o ON o.StockCode = also_bought, total
WHERE baskets * 100 >= total.n
