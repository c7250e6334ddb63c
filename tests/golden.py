"""A hand-written set of invoice lines, each row testing one rule of the RFM measures.

Two landed files: ``a.csv`` and ``b.csv``, which arrives second.  The rows
are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

AS_OF = dt.date(2011, 12, 10)
BUCKET = "landing"

# InvoiceNo, what the row tests, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FILE_A = [
    ("1001", "duplicate line", 6, "12/1/2010 8:26", 2.50, 1, "United Kingdom"),
    ("1001", "duplicate line", 6, "12/1/2010 8:26", 2.50, 1, "United Kingdom"),
    ("1002", '7" quote, comma', 2, "12/09/2011 10:00", 5.00, 1, "United Kingdom"),
    ("C1003", "return", -2, "12/10/2011 9:00", 5.00, 1, "United Kingdom"),
    ("1004", "free sample", 3, "12/10/2011 9:00", 0.0, 2, "United Kingdom"),
    ("1005", "two negatives", -2, "12/5/2011 9:5", -4.00, 2, "United Kingdom"),
    ("1006", "anonymous", 1, "12/5/2011 9:00", 9.00, None, "United Kingdom"),
    ("1007", "other country", 1, "12/5/2011 9:00", 9.00, 3, "France"),
    ("1008", "wrong case", 1, "12/5/2011 9:00", 9.00, 3, "united kingdom"),
    (None, "no invoice number", 1, "12/8/2011 9:00", 7.00, 4, "United Kingdom"),
    ("1009", "impossible date", 1, "2/30/2011 10:00", 3.00, 5, "United Kingdom"),
    ("1010", "after midnight", 1, "12/7/2011 0:01", 1.00, 6, "United Kingdom"),
    ("1010", "before midnight", 1, "12/6/2011 23:59", 1.00, 6, "United Kingdom"),
    ("1010", "shared number, future date", 1, "12/12/2011 9:00", 0.001, 7, "United Kingdom"),
    ("1011", "no price", 1, "12/5/2011 9:00", None, 8, "United Kingdom"),
    ("1012", "NaN price", 1, "12/5/2011 9:00", float("nan"), 8, "United Kingdom"),
]
FILE_B = [
    ("1002", "invoice split across files", 1, "12/09/2011 10:00", 5.00, 1, "United Kingdom"),
    ("1013", "late old invoice", 1, "1/3/2011 12:00", 20.00, 2, "United Kingdom"),
    ("1014", "new customer", 4, "12/10/2011 8:00", 1.25, 9, "United Kingdom"),
]

LINE_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
    "UnitPrice double, CustomerID bigint, Country string, file_bucket string, file_key string"
)


def rows(lines, key):
    return [(inv, "X1", note, q, d, p, c, country, BUCKET, key) for inv, note, q, d, p, c, country in lines]


def lines_df(spark, files=("a.csv", "b.csv")):
    data = {"a.csv": FILE_A, "b.csv": FILE_B}
    out = []
    for key in files:
        out += rows(data[key], key)
    return spark.createDataFrame(out, LINE_SCHEMA)


def D(x):
    return Decimal(str(x)).quantize(Decimal("0.0001"))


# CustomerID: (Monetary, Frequency, Recency)
EXPECTED_A = {1: (D(40), 2, 1), 2: (D(8), 1, 5), 4: (D(7), 0, 2), 5: (D(3), 1, None), 6: (D(2), 1, 4), 7: (D("0.001"), 1, -2)}
EXPECTED_B = {1: (D(5), 1, 1), 2: (D(20), 1, 341), 9: (D(5), 1, 0)}
EXPECTED_ALL = {
    1: (D(45), 2, 1),
    2: (D(28), 2, 5),
    4: (D(7), 0, 2),
    5: (D(3), 1, None),
    6: (D(2), 1, 4),
    7: (D("0.001"), 1, -2),
    9: (D(5), 1, 0),
}


def as_dict(rows, key="CustomerID"):
    return {r[key]: (D(r["Monetary"]), r["Frequency"], r["Recency"]) for r in rows}
