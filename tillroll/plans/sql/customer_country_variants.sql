-- Customers whose lines carry more than one country spelling.
SELECT CustomerID, count(DISTINCT coalesce(Country, chr(0) || 'null')) AS variants, count(*) AS lines,
       CAST(sum(CASE WHEN Country = 'United Kingdom' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS kept_share
FROM retail_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
HAVING count(DISTINCT coalesce(Country, chr(0) || 'null')) >= 2
