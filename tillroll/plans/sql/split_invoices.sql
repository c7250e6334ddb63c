-- Invoices whose lines landed in more than one file.
SELECT InvoiceNo, CustomerID, count(DISTINCT file_key) AS files, count(*) AS lines
FROM retail_lines WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo, CustomerID HAVING count(DISTINCT file_key) >= 2
