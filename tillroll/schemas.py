"""Schemas of the landed invoice-line data."""

from pyspark.sql import types as T

# The eight columns of a landed CSV file, in header order.
CSV_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Fixed schema used to read landed CSV files: text stays text, the two
# integer columns are 64-bit so that large quantities never overflow, and the
# price is read as a double and rounded to an exact decimal later.
RETAIL_CSV_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Columns that locate the file a line was landed in.
FILE_COLUMNS = ["file_bucket", "file_key"]

LINE_COLUMNS = CSV_COLUMNS + FILE_COLUMNS

# Exact money types: prices carry four decimals, sums are widened to the
# largest precision so that no total can overflow.
PRICE_TYPE = T.DecimalType(18, 4)
LARGE_PRICE_TYPE = T.DecimalType(28, 4)
MONEY_TYPE = T.DecimalType(38, 4)
