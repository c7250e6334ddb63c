-- Per month of first purchase, the share of its customers that buy in each later month.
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
months AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM invoices WHERE InvoiceDate IS NOT NULL),
firsts AS (SELECT CustomerID, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       count(*) AS customers, count(*) / any_value(size)::DOUBLE AS retention
FROM months JOIN firsts USING (CustomerID) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
