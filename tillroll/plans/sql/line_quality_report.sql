-- Per file and drop reason, the line count and the kept lines with unreadable dates.
WITH typed AS (
  SELECT *,
    CASE WHEN isnan(UnitPrice) OR isinf(UnitPrice) THEN NULL
         ELSE CAST(UnitPrice AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
         THEN coalesce(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M:%S'), try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'))
    END AS ts
  FROM retail_lines
),
tagged AS (
  SELECT file_key, ts,
    CASE WHEN Country IS DISTINCT FROM 'United Kingdom' THEN 'other_country'
         WHEN CustomerID IS NULL THEN 'no_customer'
         WHEN price IS NULL OR Quantity IS NULL THEN 'no_total'
         WHEN price * Quantity <= 0 THEN 'not_positive'
         ELSE 'kept' END AS reason
  FROM typed
)
SELECT file_key, reason, count(*) AS lines, sum(CASE WHEN reason = 'kept' AND ts IS NULL THEN 1 ELSE 0 END) AS bad_date
FROM tagged GROUP BY 1, 2
