"""Workbook jobs: landing-folder inventory, rejected files, ingest and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.operators.star import split_star
from starmart.plans import sales
from starmart.session import new_work_folder
from starmart.sources import store, tables, workbooks


#: The sales sheet's columns as stored, for jobs that can't look at all workbooks first.
SALES_COLUMNS = (
    T.StructType().add("PRODUCTID", "long").add("ORDERID", "long").add("ORDERDATE", "timestamp_ntz").add("ORDERPRIORITY", "string")
    .add("ORDERQUANTITY", "long").add("DISCOUNT", "double").add("UNITPRICE", "double").add("SHIPPINGPRICE", "double")
    .add("TOTAL", "double").add("TOTALAFTERDISCOUNT", "double").add("BOXSIZE", "string").add("SHIPPINGCOST", "double")
    .add("BOXCOST", "double").add("DELIVERYDATE", "string").add("CUSTOMERID", "long").add("CUSTOMERNAME", "string")
    .add("CUSTOMERREGION", "string").add("CUSTOMERSEGMENT", "string").add("PRODUCTNAME", "string")
    .add("PRODUCTCATEGORY", "string").add("PRODUCTBASEMARGIN", "double").add("REVENUE", "double"))


def workbook_sheet_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.sheet_inventory(tables.workbook_files(spark, folder))


def workbook_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.rejected_files(tables.workbook_files(spark, folder))


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of sheet 'Sales' of every readable workbook, with SOURCEPATH and SHEETROW."""
    return workbooks.read_workbooks(tables.workbook_files(spark, folder), sales.SHEET)


def workbook_star_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landing workbooks and store their star; one row per stored table.

    Workbooks are decoded once.  The files that could not be read are listed in the folder
    ``_rejected`` beside the star's tables.
    """
    files = tables.workbook_files(spark, folder)
    root = new_work_folder(spark, "workbook-star")
    decoded = workbooks.decode_workbooks(files, sales.SHEET)
    decoded.rejected().write.parquet(f"{store.star_folder(root, sales.SHEET)}/_rejected")
    rows = decoded.rows().drop("SOURCEPATH", "SHEETROW")
    return store.summary(spark, store.publish_star(split_star(rows, sales.sales_spec(spark, folder)), root))
