-- Quintile scores 1 to 5 of each United Kingdom customer on recency, frequency and monetary value.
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
rfm AS (
  SELECT CustomerID, sum(TotalBill) AS Monetary, count(InvoiceNo) AS Frequency,
         CAST(DATE '2024-07-01' - max(CAST(InvoiceDate AS DATE)) AS INTEGER) AS Recency
  FROM invoices GROUP BY CustomerID
),
scored AS (
  SELECT CustomerID,
    CAST(6 - ntile(5) OVER (ORDER BY Recency ASC, CustomerID ASC) AS INTEGER) AS r_score,
    CAST(6 - ntile(5) OVER (ORDER BY Frequency DESC, CustomerID ASC) AS INTEGER) AS f_score,
    CAST(6 - ntile(5) OVER (ORDER BY Monetary DESC, CustomerID ASC) AS INTEGER) AS m_score
  FROM rfm WHERE Recency IS NOT NULL
)
SELECT CustomerID, r_score, f_score, m_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM scored
