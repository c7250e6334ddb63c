-- Line contents that occur at least twice, with copies and files.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS copies, count(DISTINCT file_key) AS files
FROM retail_lines GROUP BY ALL HAVING count(*) >= 2
