"""Reference SQL for the change-feed jobs, written for DuckDB.

Views ``sales_feed``, ``sales_sheet`` and ``star_layout`` hold the input
tables.  The constants state what the Spark jobs of the same name return.
"""

from starmart.plans.sales_sql import STAR

_CONTENT = ("CHANGETYPE, PRODUCTID, ORDERID, ORDERDATE, ORDERPRIORITY, ORDERQUANTITY, DISCOUNT, UNITPRICE, "
            "SHIPPINGPRICE, TOTAL, TOTALAFTERDISCOUNT, BOXSIZE, SHIPPINGCOST, BOXCOST, DELIVERYDATE, "
            "CUSTOMERID, CUSTOMERNAME, CUSTOMERREGION, CUSTOMERSEGMENT, PRODUCTNAME, PRODUCTCATEGORY, "
            "PRODUCTBASEMARGIN, REVENUE")

_OUTPUT = ("FEEDOFFSET, RECEIVEDAT, CHANGETYPE, PRODUCTID, ORDERID, ORDERPRIORITY, ORDERQUANTITY, DISCOUNT, "
           "SHIPPINGPRICE, TOTAL, TOTALAFTERDISCOUNT, BOXSIZE, SHIPPINGCOST, BOXCOST, DELIVERYDATE, CUSTOMERID, "
           "REVENUE, UNITPRICE, PRODUCTNAME, PRODUCTCATEGORY, PRODUCTBASEMARGIN, CUSTOMERNAME, CUSTOMERREGION, "
           "CUSTOMERSEGMENT, ORDERDATE")

# Feed rows that no earlier row repeats, then the latest of them per line.
FEED_STATE = f"""
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY RECEIVEDAT, FEEDOFFSET) AS rn
    FROM sales_feed) WHERE rn = 1),
current_lines AS (
  SELECT * EXCLUDE (rn, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY ORDERID, PRODUCTID ORDER BY RECEIVEDAT DESC, FEEDOFFSET DESC) AS rk
    FROM firsts) WHERE rk = 1 AND CHANGETYPE <> 'delete')"""

FEED_DEDUP_RESENDS = f"WITH {FEED_STATE.strip()}\nSELECT {_OUTPUT} FROM firsts"

FEED_CURRENT_LINES = f"WITH {FEED_STATE.strip()}\nSELECT {_OUTPUT} FROM current_lines"

_FACT = ("PRODUCTID, ORDERID, ORDERPRIORITY, ORDERQUANTITY, DISCOUNT, SHIPPINGPRICE, TOTAL, TOTALAFTERDISCOUNT, "
         "BOXSIZE, SHIPPINGCOST, BOXCOST, DELIVERYDATE, CUSTOMERID, REVENUE")

_STORED_FACT = """
stored_fact AS (
  SELECT PRODUCTID, ORDERID, ORDERPRIORITY, ORDERQUANTITY, DISCOUNT, SHIPPINGPRICE, TOTAL, TOTALAFTERDISCOUNT,
         BOXSIZE, SHIPPINGCOST, BOXCOST,
         CASE WHEN DELIVERYDATE IS NULL OR trim(DELIVERYDATE) = '' THEN NULL
              WHEN regexp_full_match(DELIVERYDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strptime(DELIVERYDATE, '%Y-%m-%d')
              WHEN regexp_full_match(DELIVERYDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN strptime(DELIVERYDATE, '%m/%d/%Y')
              WHEN regexp_full_match(DELIVERYDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN strptime(DELIVERYDATE, '%m/%d/%Y %H:%M')
              ELSE strptime(DELIVERYDATE, '%m/%d/%Y %H:%M:%S') END AS DELIVERYDATE,
         CUSTOMERID, REVENUE
  FROM fact),
named AS (SELECT DISTINCT ORDERID, PRODUCTID FROM sales_feed),
upsert_fact AS (
  SELECT * FROM stored_fact s
  WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.ORDERID = s.ORDERID AND n.PRODUCTID = s.PRODUCTID)
  UNION ALL
  SELECT """ + _FACT + """ FROM current_lines)"""

FEED_UPSERT_FACT = ("WITH " + STAR.strip() + "," + FEED_STATE + "," + _STORED_FACT
                    + "\nSELECT * FROM upsert_fact")


def _upsert(dim: str, key: str, cols: str) -> str:
    return f"""
latest_{dim} AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY RECEIVEDAT DESC, FEEDOFFSET DESC) AS rk
    FROM current_lines) WHERE rk = 1),
upsert_{dim} AS (
  SELECT {cols} FROM dim_{dim} d WHERE NOT EXISTS (SELECT 1 FROM latest_{dim} l WHERE l.{key} = d.{key})
  UNION ALL SELECT {cols} FROM latest_{dim})"""


_PRODUCT_COLS = "UNITPRICE, PRODUCTID, PRODUCTNAME, PRODUCTCATEGORY, PRODUCTBASEMARGIN"
_CUSTOMER_COLS = "CUSTOMERID, CUSTOMERNAME, CUSTOMERREGION, CUSTOMERSEGMENT"

FEED_UPSERT_PRODUCTS = ("WITH " + STAR.strip() + "," + FEED_STATE + ","
                        + _upsert("product", "PRODUCTID", _PRODUCT_COLS) + "\nSELECT * FROM upsert_product")

FEED_UPSERT_CUSTOMERS = ("WITH " + STAR.strip() + "," + FEED_STATE + ","
                         + _upsert("customer", "CUSTOMERID", _CUSTOMER_COLS) + "\nSELECT * FROM upsert_customer")

FEED_UNKNOWN_KEYS = "WITH " + STAR.strip() + "," + FEED_STATE + """
SELECT FEEDOFFSET, ORDERID, PRODUCTID, CUSTOMERID,
       CASE WHEN nc AND np THEN 'both' WHEN nc THEN 'customer' ELSE 'product' END AS MISSING
FROM (
  SELECT l.*,
    NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.CUSTOMERID IS NOT DISTINCT FROM l.CUSTOMERID) AS nc,
    NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.PRODUCTID IS NOT DISTINCT FROM l.PRODUCTID) AS np
  FROM current_lines l)
WHERE nc OR np"""

# The star after the feed: upserted fact, dimensions and orders, each distinct.
_CURRENT_STAR = ("WITH " + STAR.strip() + "," + FEED_STATE + "," + _STORED_FACT + ","
                 + _upsert("product", "PRODUCTID", _PRODUCT_COLS) + ","
                 + _upsert("customer", "CUSTOMERID", _CUSTOMER_COLS) + ","
                 + _upsert("order", "ORDERID", "ORDERID, ORDERDATE") + """,
new_fact AS (SELECT DISTINCT * FROM upsert_fact),
new_product AS (SELECT DISTINCT * FROM upsert_product),
new_customer AS (SELECT DISTINCT * FROM upsert_customer),
new_order AS (SELECT DISTINCT * FROM upsert_order),
new_merged AS (
  SELECT f.*, p.UNITPRICE, p.PRODUCTNAME, p.PRODUCTCATEGORY, p.PRODUCTBASEMARGIN,
         c.CUSTOMERNAME, c.CUSTOMERREGION, c.CUSTOMERSEGMENT, o.ORDERDATE,
         CAST(CASE WHEN isnan(f.REVENUE) THEN NULL ELSE f.REVENUE END AS DECIMAL(38,6)) AS DREV
  FROM new_fact f
  JOIN new_product p ON f.PRODUCTID IS NOT DISTINCT FROM p.PRODUCTID
  JOIN new_customer c ON f.CUSTOMERID IS NOT DISTINCT FROM c.CUSTOMERID
  JOIN new_order o ON f.ORDERID IS NOT DISTINCT FROM o.ORDERID)""")

FEED_INCREMENTAL_PUBLISH = _CURRENT_STAR + """
SELECT 'dim_PRODUCT' AS TABLENAME,
       ['UNITPRICE', 'PRODUCTID', 'PRODUCTNAME', 'PRODUCTCATEGORY', 'PRODUCTBASEMARGIN'] AS COLUMNS,
       (SELECT CAST(count(*) AS BIGINT) FROM new_product) AS ROWCOUNT
UNION ALL SELECT 'dim_CUSTOMER', ['CUSTOMERID', 'CUSTOMERNAME', 'CUSTOMERREGION', 'CUSTOMERSEGMENT'],
       (SELECT count(*) FROM new_customer)
UNION ALL SELECT 'dim_ORDER', ['ORDERID', 'ORDERDATE'], (SELECT count(*) FROM new_order)
UNION ALL SELECT 'fact_SALES', ['PRODUCTID', 'ORDERID', 'ORDERPRIORITY', 'ORDERQUANTITY', 'DISCOUNT',
       'SHIPPINGPRICE', 'TOTAL', 'TOTALAFTERDISCOUNT', 'BOXSIZE', 'SHIPPINGCOST', 'BOXCOST', 'DELIVERYDATE',
       'CUSTOMERID', 'REVENUE'], (SELECT count(*) FROM new_fact)"""

CURRENT_REVENUE_BY_MONTH = _CURRENT_STAR + """,
monthly AS (
  SELECT date_trunc('month', ORDERDATE)::DATE AS MONTHSTART, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS REVENUE
  FROM new_merged WHERE ORDERDATE IS NOT NULL GROUP BY 1),
calendar AS (
  SELECT g::DATE AS MONTHSTART FROM (SELECT min(MONTHSTART) AS lo, max(MONTHSTART) AS hi FROM monthly),
       generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g))
SELECT c.MONTHSTART, strftime(c.MONTHSTART, '%b') AS MONTH, coalesce(m.REVENUE, 0) AS REVENUE
FROM calendar c LEFT JOIN monthly m USING (MONTHSTART) ORDER BY 1"""

CURRENT_TOP_CUSTOMERS_BY_REVENUE = _CURRENT_STAR + """
SELECT CUSTOMERID, CUSTOMERNAME, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS LIFETIMEREVENUE
FROM new_merged WHERE CUSTOMERID IS NOT NULL AND CUSTOMERNAME IS NOT NULL GROUP BY 1, 2
ORDER BY LIFETIMEREVENUE DESC, CUSTOMERID, CUSTOMERNAME LIMIT 10"""
