"""Date parsing by layout and month helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import convert_date_columns
from starmart.functions.months import fill_month_gaps, month_label, month_start


def test_date_text(spark):
    df = spark.createDataFrame([("2017-01-02",), ("1/2/2017",), ("1/2/2017 3:04",), ("12/31/2017 23:59:59",),
                                (None,), ("",), ("  ",)], "DELIVERYDATE string")
    got = [r.DELIVERYDATE for r in convert_date_columns(df).collect()]
    assert got == [dt.datetime(2017, 1, 2), dt.datetime(2017, 1, 2), dt.datetime(2017, 1, 2, 3, 4),
                   dt.datetime(2017, 12, 31, 23, 59, 59), None, None, None]
    assert convert_date_columns(df).schema["DELIVERYDATE"].dataType == T.TimestampNTZType()


def test_bad_date_text_fails(spark):
    df = spark.createDataFrame([("junk",)], "ORDERDATE string")
    with pytest.raises(Exception, match="unparseable date"):
        convert_date_columns(df).collect()


def test_numeric_date_column_rejected(spark):
    df = spark.createDataFrame([(1,)], "UPDATEDATE bigint")
    with pytest.raises(TypeError):
        convert_date_columns(df)
    assert convert_date_columns(df, exclude=("UPDATEDATE",)).collect()[0][0] == 1


def test_month_labels_repeat_across_years(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 5),), (dt.datetime(2018, 1, 9),)], "D timestamp_ntz")
    monthly = df.groupBy(month_start(F.col("D")).alias("M")).agg(F.count(F.lit(1)).alias("N"))
    filled = fill_month_gaps(monthly, "M", {"N": F.col("N")}).orderBy("M")
    rows = filled.select(month_label(F.col("M")).alias("L"), "N").collect()
    assert len(rows) == 13
    assert rows[0].L == "Jan" and rows[-1].L == "Jan"
    assert [r.N for r in rows] == [1] + [0] * 11 + [1]
