"""Small hand-made sales sheets for edge cases (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

SHEET_SCHEMA = T.StructType([
    T.StructField("Order ID", T.LongType()),
    T.StructField("Order Date", T.TimestampNTZType()),
    T.StructField("Product ID", T.LongType()),
    T.StructField("Unit Price", T.DoubleType()),
    T.StructField("Customer ID", T.LongType()),
    T.StructField("Customer Name", T.StringType()),
    T.StructField("Customer Segment", T.StringType()),
    T.StructField("Revenue", T.DoubleType()),
])


def d(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# The edge rows: repeated line, month boundary, empty month, nulls in keys.
EDGE_ROWS = [
    (1, d("2017-11-05"), 10, 5.0, 1, "Ada", "Retail", 10.00),
    (1, d("2017-11-05"), 11, 7.0, 1, "Ada", "Retail", 20.00),
    (1, d("2017-11-05"), 11, 7.0, 1, "Ada", "Retail", 20.00),
    (2, d("2017-11-30 23:59:59"), 10, 5.0, 2, "Bo", "Trade", 30.00),
    (3, d("2018-01-01"), 10, 5.0, 3, "Cy", None, 5.00),
    (4, d("2018-01-15"), 11, 7.0, 4, None, "Retail", 40.00),
    (5, None, 10, 5.0, 3, "Cy", None, 1.00),
    (6, d("2018-02-01"), None, None, 5, "Di", "Online", None),
]


def edge_sheet(spark, rows=EDGE_ROWS):
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def edge_spec():
    from starmart.operators.layout import StarSpec
    return StarSpec.of("Sales", [("PRODUCT", ["UNITPRICE"]), ("CUSTOMER", []), ("ORDER", [])], [])
