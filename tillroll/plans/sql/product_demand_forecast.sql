-- Units sold per product in the four weeks from each cutoff, and the mean of up to thirteen such periods before.
WITH typed AS (
  SELECT *,
    CASE WHEN isnan(UnitPrice) OR isinf(UnitPrice) THEN NULL
         ELSE CAST(UnitPrice AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
         THEN coalesce(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M:%S'), try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'))
    END AS ts
  FROM retail_lines
),
units AS (
  SELECT StockCode, CAST(floor((CAST(ts AS DATE) - DATE '2023-07-03') / 28.0) AS INTEGER) AS period, sum(Quantity) AS units
  FROM typed WHERE StockCode IS NOT NULL AND Quantity > 0 AND price > 0 AND ts IS NOT NULL GROUP BY ALL
),
started AS (SELECT StockCode, min(period) AS first FROM units GROUP BY ALL),
cutoffs AS (SELECT unnest(range(0, 13)) AS n)
SELECT DATE '2023-07-03' + CAST(28 * n AS INTEGER) AS cutoff, s.StockCode,
       CAST(coalesce(sum(units) FILTER (period = n), 0) AS BIGINT) AS actual_units,
       coalesce(sum(units) FILTER (period < n AND period >= n - 13), 0)::DOUBLE / least(13, n - first) AS predicted_units
FROM cutoffs JOIN started s ON first < n JOIN units u ON u.StockCode = s.StockCode
GROUP BY n, s.StockCode, first
