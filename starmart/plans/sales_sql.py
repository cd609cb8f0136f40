"""Reference SQL for the sales star jobs, written for DuckDB.

Each constant states in plain SQL what the Spark job of the same name
returns when the tables ``sales_sheet`` and ``star_layout`` are registered
as views, for the standard layout (PRODUCT with UNITPRICE listed,
CUSTOMER, ORDER; ORDERPRIORITY and ORDERQUANTITY pinned).  The tests
compare the jobs with them.  Money is summed as DECIMAL(38,6) and returned
as DOUBLE, exactly as the jobs do.
"""

# The star split from the sheet, stored, reloaded and joined back.
STAR = """
fact AS (
  SELECT DISTINCT ProductID AS PRODUCTID, OrderID AS ORDERID, OrderPriority AS ORDERPRIORITY,
         OrderQuantity AS ORDERQUANTITY, Discount AS DISCOUNT, ShippingPrice AS SHIPPINGPRICE,
         Total AS TOTAL, TotalAfterDiscount AS TOTALAFTERDISCOUNT, BoxSize AS BOXSIZE,
         ShippingCost AS SHIPPINGCOST, BoxCost AS BOXCOST, DeliveryDate AS DELIVERYDATE,
         CustomerID AS CUSTOMERID, Revenue AS REVENUE
  FROM sales_sheet),
dim_product AS (
  SELECT DISTINCT UnitPrice AS UNITPRICE, ProductID AS PRODUCTID, ProductName AS PRODUCTNAME,
         ProductCategory AS PRODUCTCATEGORY, ProductBaseMargin AS PRODUCTBASEMARGIN
  FROM sales_sheet),
dim_customer AS (
  SELECT DISTINCT CustomerID AS CUSTOMERID, CustomerName AS CUSTOMERNAME,
         CustomerRegion AS CUSTOMERREGION, CustomerSegment AS CUSTOMERSEGMENT
  FROM sales_sheet),
dim_order AS (SELECT DISTINCT OrderID AS ORDERID, OrderDate AS ORDERDATE FROM sales_sheet),
merged AS (
  SELECT f.PRODUCTID, f.ORDERID, f.ORDERPRIORITY, f.ORDERQUANTITY, f.DISCOUNT, f.SHIPPINGPRICE,
         f.TOTAL, f.TOTALAFTERDISCOUNT, f.BOXSIZE, f.SHIPPINGCOST, f.BOXCOST,
         CASE WHEN f.DELIVERYDATE IS NULL OR trim(f.DELIVERYDATE) = '' THEN NULL
              WHEN regexp_full_match(f.DELIVERYDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strptime(f.DELIVERYDATE, '%Y-%m-%d')
              WHEN regexp_full_match(f.DELIVERYDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN strptime(f.DELIVERYDATE, '%m/%d/%Y')
              WHEN regexp_full_match(f.DELIVERYDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN strptime(f.DELIVERYDATE, '%m/%d/%Y %H:%M')
              ELSE strptime(f.DELIVERYDATE, '%m/%d/%Y %H:%M:%S') END AS DELIVERYDATE,
         f.CUSTOMERID, f.REVENUE,
         p.UNITPRICE, p.PRODUCTNAME, p.PRODUCTCATEGORY, p.PRODUCTBASEMARGIN,
         c.CUSTOMERNAME, c.CUSTOMERREGION, c.CUSTOMERSEGMENT, o.ORDERDATE
  FROM fact f
  JOIN dim_product p ON f.PRODUCTID IS NOT DISTINCT FROM p.PRODUCTID
  JOIN dim_customer c ON f.CUSTOMERID IS NOT DISTINCT FROM c.CUSTOMERID
  JOIN dim_order o ON f.ORDERID IS NOT DISTINCT FROM o.ORDERID),
rev AS (
  SELECT *, CAST(CASE WHEN isnan(REVENUE) THEN NULL ELSE REVENUE END AS DECIMAL(38,6)) AS DREV
  FROM merged)"""


def _with(body: str) -> str:
    return "WITH " + STAR.strip() + ",\n" + body.strip()


_MONTHS = """
monthly AS (
  SELECT date_trunc('month', ORDERDATE)::DATE AS MONTHSTART,
         CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS REVENUE, count(*) AS LINES
  FROM rev WHERE ORDERDATE IS NOT NULL GROUP BY 1),
calendar AS (
  SELECT g::DATE AS MONTHSTART
  FROM (SELECT min(MONTHSTART) AS lo, max(MONTHSTART) AS hi FROM monthly),
       generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g)),
filled AS (
  SELECT c.MONTHSTART, coalesce(m.REVENUE, 0) AS REVENUE, coalesce(m.LINES, 0) AS LINES
  FROM calendar c LEFT JOIN monthly m USING (MONTHSTART))"""

REVENUE_BY_MONTH = _with(_MONTHS + """
SELECT MONTHSTART, strftime(MONTHSTART, '%b') AS MONTH, REVENUE FROM filled ORDER BY MONTHSTART""")

ORDERS_PER_MONTH = _with(_MONTHS + """
SELECT MONTHSTART, strftime(MONTHSTART, '%b') AS MONTH, CAST(LINES AS BIGINT) AS ORDERSPERMONTH
FROM filled ORDER BY MONTHSTART""")

RUNNING_AVG_ORDER_VOLUME = _with(_MONTHS + """
SELECT MONTHSTART, strftime(MONTHSTART, '%b') AS MONTH,
       avg(LINES) OVER (ORDER BY MONTHSTART ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS AVERAGEGORDERVOLUMEPERMONTH
FROM filled ORDER BY MONTHSTART""")

REVENUE_BY_SEGMENT = _with("""
SELECT CUSTOMERSEGMENT, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS REVENUE
FROM rev WHERE CUSTOMERSEGMENT IS NOT NULL GROUP BY 1 ORDER BY REVENUE DESC, CUSTOMERSEGMENT""")

SEGMENT_RANKING = _with("""
seg AS (SELECT CUSTOMERSEGMENT, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS REVENUE
        FROM rev WHERE CUSTOMERSEGMENT IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY REVENUE DESC, CUSTOMERSEGMENT) AS INTEGER) AS POSITION,
       CUSTOMERSEGMENT, REVENUE FROM seg ORDER BY POSITION""")

SALES_CUBE = _with("""
dated AS (SELECT *, date_trunc('month', ORDERDATE)::DATE AS MONTHSTART FROM rev)
SELECT PRODUCTCATEGORY, CUSTOMERREGION, CUSTOMERSEGMENT, MONTHSTART,
       CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS REVENUE, count(DISTINCT ORDERID) AS ORDERS
FROM dated GROUP BY CUBE (PRODUCTCATEGORY, CUSTOMERREGION, CUSTOMERSEGMENT, MONTHSTART)
HAVING (PRODUCTCATEGORY IS NOT NULL OR grouping(PRODUCTCATEGORY) = 1)
   AND (CUSTOMERREGION IS NOT NULL OR grouping(CUSTOMERREGION) = 1)
   AND (CUSTOMERSEGMENT IS NOT NULL OR grouping(CUSTOMERSEGMENT) = 1)
   AND (MONTHSTART IS NOT NULL OR grouping(MONTHSTART) = 1)""")

CUSTOMER_COHORT_RETENTION = _with("""
bought AS (
  SELECT DISTINCT CUSTOMERID, date_trunc('month', ORDERDATE)::DATE AS M
  FROM merged WHERE CUSTOMERID IS NOT NULL AND ORDERDATE IS NOT NULL),
won AS (SELECT CUSTOMERID, min(M) AS COHORT FROM bought GROUP BY 1),
sizes AS (SELECT COHORT, count(*) AS N FROM won GROUP BY 1),
active AS (SELECT COHORT, M, count(*) AS N FROM bought JOIN won USING (CUSTOMERID) GROUP BY 1, 2),
calendar AS (
  SELECT g::DATE AS M FROM (SELECT min(M) AS lo, max(M) AS hi FROM bought),
       generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g))
SELECT s.COHORT, CAST(date_diff('month', s.COHORT, c.M) AS INTEGER) AS MONTHSAFTER, s.N AS COHORTSIZE,
       coalesce(a.N, 0) AS ACTIVE, coalesce(a.N, 0) / s.N AS RETENTION
FROM sizes s JOIN calendar c ON c.M >= s.COHORT LEFT JOIN active a ON a.COHORT = s.COHORT AND a.M = c.M""")

PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT OrderID AS O, ProductID AS P FROM sales_sheet WHERE ProductID IS NOT NULL),
sold AS (SELECT P, count(*) AS N FROM b GROUP BY 1)
SELECT x.P AS PRODUCTA, y.P AS PRODUCTB, count(*) AS ORDERS,
       count(*) * (SELECT count(DISTINCT O) FROM b) / any_value(m.N) / any_value(n.N) AS LIFT
FROM b x JOIN b y ON x.O = y.O AND x.P < y.P JOIN sold m ON m.P = x.P JOIN sold n ON n.P = y.P GROUP BY 1, 2"""

CUSTOMER_LIFETIME_REVENUE = _with("""
SELECT CUSTOMERID, CUSTOMERNAME, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS LIFETIMEREVENUE
FROM rev WHERE CUSTOMERID IS NOT NULL AND CUSTOMERNAME IS NOT NULL GROUP BY 1, 2""")

CUSTOMER_LIFETIME_VOLUME = _with("""
SELECT CUSTOMERID, CUSTOMERNAME, CAST(count(ORDERID) AS BIGINT) AS LIFETIMEORDERVOLUME
FROM rev WHERE CUSTOMERID IS NOT NULL AND CUSTOMERNAME IS NOT NULL GROUP BY 1, 2""")

TOP_CUSTOMERS_BY_REVENUE = _with("""
SELECT CUSTOMERID, CUSTOMERNAME, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS LIFETIMEREVENUE
FROM rev WHERE CUSTOMERID IS NOT NULL AND CUSTOMERNAME IS NOT NULL GROUP BY 1, 2
ORDER BY LIFETIMEREVENUE DESC, CUSTOMERID, CUSTOMERNAME LIMIT 10""")

TOP_CUSTOMERS_BY_VOLUME = _with("""
SELECT CUSTOMERID, CUSTOMERNAME, CAST(count(ORDERID) AS BIGINT) AS LIFETIMEORDERVOLUME
FROM rev WHERE CUSTOMERID IS NOT NULL AND CUSTOMERNAME IS NOT NULL GROUP BY 1, 2
ORDER BY LIFETIMEORDERVOLUME DESC, CUSTOMERID, CUSTOMERNAME LIMIT 10""")

REVENUE_BY_MONTH_2017 = _with("""
monthly AS (
  SELECT date_trunc('month', ORDERDATE)::DATE AS MONTHSTART, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS REVENUE
  FROM rev WHERE ORDERDATE >= TIMESTAMP '2017-01-01' AND ORDERDATE < TIMESTAMP '2018-01-01' GROUP BY 1),
calendar AS (
  SELECT g::DATE AS MONTHSTART FROM (SELECT min(MONTHSTART) AS lo, max(MONTHSTART) AS hi FROM monthly),
       generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g))
SELECT c.MONTHSTART, strftime(c.MONTHSTART, '%b') AS MONTH, coalesce(m.REVENUE, 0) AS REVENUE
FROM calendar c LEFT JOIN monthly m USING (MONTHSTART) ORDER BY 1""")

REVENUE_BY_SEGMENT_AND_MONTH = _with("""
monthly AS (
  SELECT CUSTOMERSEGMENT, date_trunc('month', ORDERDATE)::DATE AS MONTHSTART,
         CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS REVENUE
  FROM rev WHERE ORDERDATE IS NOT NULL AND CUSTOMERSEGMENT IS NOT NULL GROUP BY 1, 2),
calendar AS (
  SELECT g::DATE AS MONTHSTART FROM (SELECT min(MONTHSTART) AS lo, max(MONTHSTART) AS hi FROM monthly),
       generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g)),
segments AS (SELECT DISTINCT CUSTOMERSEGMENT FROM monthly)
SELECT s.CUSTOMERSEGMENT, c.MONTHSTART, coalesce(m.REVENUE, 0) AS REVENUE
FROM segments s CROSS JOIN calendar c
LEFT JOIN monthly m ON m.CUSTOMERSEGMENT = s.CUSTOMERSEGMENT AND m.MONTHSTART = c.MONTHSTART
ORDER BY 1, 2""")

DISTINCT_ORDERS_PER_MONTH = _with("""
monthly AS (
  SELECT date_trunc('month', ORDERDATE)::DATE AS MONTHSTART, count(DISTINCT ORDERID) AS ORDERS
  FROM rev WHERE ORDERDATE IS NOT NULL GROUP BY 1),
calendar AS (
  SELECT g::DATE AS MONTHSTART FROM (SELECT min(MONTHSTART) AS lo, max(MONTHSTART) AS hi FROM monthly),
       generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g))
SELECT c.MONTHSTART, CAST(coalesce(m.ORDERS, 0) AS BIGINT) AS ORDERS
FROM calendar c LEFT JOIN monthly m USING (MONTHSTART) ORDER BY 1""")

AVERAGE_ORDER_VALUE_PER_MONTH = _with("""
monthly AS (
  SELECT date_trunc('month', ORDERDATE)::DATE AS MONTHSTART, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS REVENUE,
         count(DISTINCT ORDERID) AS ORDERS
  FROM rev WHERE ORDERDATE IS NOT NULL GROUP BY 1),
calendar AS (
  SELECT g::DATE AS MONTHSTART FROM (SELECT min(MONTHSTART) AS lo, max(MONTHSTART) AS hi FROM monthly),
       generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g))
SELECT c.MONTHSTART, coalesce(m.REVENUE, 0) AS REVENUE, CAST(coalesce(m.ORDERS, 0) AS BIGINT) AS ORDERS,
       CASE WHEN coalesce(m.ORDERS, 0) > 0 THEN m.REVENUE / m.ORDERS END AS AVERAGEORDERVALUE
FROM calendar c LEFT JOIN monthly m USING (MONTHSTART) ORDER BY 1""")

TOP_CUSTOMERS_PER_SEGMENT = _with("""
groups AS (
  SELECT CUSTOMERSEGMENT, CUSTOMERID, CUSTOMERNAME, CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS SEGMENTREVENUE
  FROM rev WHERE CUSTOMERSEGMENT IS NOT NULL AND CUSTOMERID IS NOT NULL AND CUSTOMERNAME IS NOT NULL
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY CUSTOMERSEGMENT
                 ORDER BY SEGMENTREVENUE DESC, CUSTOMERID, CUSTOMERNAME) AS INTEGER) AS POSITION
  FROM groups)
SELECT CUSTOMERSEGMENT, POSITION, CUSTOMERID, CUSTOMERNAME, SEGMENTREVENUE FROM ranked
WHERE POSITION <= 10 ORDER BY 1, 2""")

NULL_GROUP_KEYS = _with("""
SELECT 'ORDERDATE' AS GROUPCOLUMN, CAST(count(*) AS BIGINT) AS NULLROWS,
       CAST(coalesce(sum(DREV), 0) AS DOUBLE) AS NULLREVENUE FROM rev WHERE ORDERDATE IS NULL
UNION ALL SELECT 'CUSTOMERSEGMENT', count(*), CAST(coalesce(sum(DREV), 0) AS DOUBLE) FROM rev
  WHERE CUSTOMERSEGMENT IS NULL
UNION ALL SELECT 'CUSTOMERID', count(*), CAST(coalesce(sum(DREV), 0) AS DOUBLE) FROM rev WHERE CUSTOMERID IS NULL
UNION ALL SELECT 'CUSTOMERNAME', count(*), CAST(coalesce(sum(DREV), 0) AS DOUBLE) FROM rev
  WHERE CUSTOMERNAME IS NULL""")

MERGED_SALES_TABLE = _with("SELECT * EXCLUDE (DREV) FROM rev")

PARTIAL_STAR_JOIN = _with("""
partial AS (
  SELECT f.*, c.CUSTOMERNAME, c.CUSTOMERREGION, c.CUSTOMERSEGMENT, o.ORDERDATE
  FROM fact f
  JOIN dim_customer c ON f.CUSTOMERID IS NOT DISTINCT FROM c.CUSTOMERID
  JOIN dim_order o ON f.ORDERID IS NOT DISTINCT FROM o.ORDERID)
SELECT PRODUCTID, ORDERID, ORDERPRIORITY, ORDERQUANTITY, DISCOUNT, SHIPPINGPRICE, TOTAL, TOTALAFTERDISCOUNT,
       BOXSIZE, SHIPPINGCOST, BOXCOST,
       CASE WHEN DELIVERYDATE IS NULL OR trim(DELIVERYDATE) = '' THEN NULL
            WHEN regexp_full_match(DELIVERYDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strptime(DELIVERYDATE, '%Y-%m-%d')
            WHEN regexp_full_match(DELIVERYDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN strptime(DELIVERYDATE, '%m/%d/%Y')
            WHEN regexp_full_match(DELIVERYDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN strptime(DELIVERYDATE, '%m/%d/%Y %H:%M')
            ELSE strptime(DELIVERYDATE, '%m/%d/%Y %H:%M:%S') END AS DELIVERYDATE,
       CUSTOMERID, REVENUE, CUSTOMERNAME, CUSTOMERREGION, CUSTOMERSEGMENT, ORDERDATE
FROM partial""")

DIM_PRODUCT = _with("SELECT * FROM dim_product")
DIM_CUSTOMER = _with("SELECT * FROM dim_customer")
DIM_ORDER = _with("SELECT * FROM dim_order")
FACT_SALES = _with("SELECT * FROM fact")

DIMENSION_KEY_CONFLICTS = _with("""
SELECT 'PRODUCT' AS DIMENSION, PRODUCTID AS KEYVALUE, CAST(count(*) AS BIGINT) AS VERSIONS
FROM dim_product GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'CUSTOMER', CUSTOMERID, count(*) FROM dim_customer GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'ORDER', ORDERID, count(*) FROM dim_order GROUP BY 2 HAVING count(*) > 1""")

SHEET_COLUMNS = ("ProductID, OrderID, OrderDate, OrderPriority, OrderQuantity, Discount, UnitPrice, "
                 "ShippingPrice, Total, TotalAfterDiscount, BoxSize, ShippingCost, BoxCost, DeliveryDate, "
                 "CustomerID, CustomerName, CustomerRegion, CustomerSegment, ProductName, ProductCategory, "
                 "ProductBaseMargin, Revenue")

DISTINCT_ROWS = "SELECT DISTINCT * FROM sales_sheet"
PARQUET_DEDUP_SINK = DISTINCT_ROWS

DUPLICATE_LINE_REPORT = f"""
SELECT {SHEET_COLUMNS}, CAST(count(*) AS BIGINT) AS COPIES FROM sales_sheet
GROUP BY ALL HAVING count(*) > 1"""

PREVIEW_ROWS = f"""
SELECT * FROM sales_sheet
ORDER BY {', '.join(c.strip() + ' ASC NULLS FIRST' for c in SHEET_COLUMNS.split(','))} LIMIT 5"""

MONTH_LABEL = """
SELECT DISTINCT date_trunc('month', OrderDate)::DATE AS MONTHSTART,
       strftime(date_trunc('month', OrderDate)::DATE, '%b') AS MONTH
FROM sales_sheet WHERE OrderDate IS NOT NULL ORDER BY 1"""

MONTH_GAP_FILL = """
WITH monthly AS (
  SELECT date_trunc('month', OrderDate)::DATE AS MONTHSTART, count(*) AS LINES
  FROM sales_sheet WHERE OrderDate IS NOT NULL GROUP BY 1),
calendar AS (
  SELECT g::DATE AS MONTHSTART FROM (SELECT min(MONTHSTART) AS lo, max(MONTHSTART) AS hi FROM monthly),
       generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g))
SELECT c.MONTHSTART, CAST(coalesce(m.LINES, 0) AS BIGINT) AS LINES, m.LINES IS NULL AS FILLED
FROM calendar c LEFT JOIN monthly m USING (MONTHSTART) ORDER BY 1"""

CUSTOMER_NAME_VARIANTS = """
SELECT CustomerID AS CUSTOMERID, list_sort(list(DISTINCT CustomerName)) AS NAMES,
       CAST(count(DISTINCT CustomerName) AS INTEGER) AS NAMECOUNT
FROM sales_sheet WHERE CustomerID IS NOT NULL AND CustomerName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CustomerName) > 1"""

DATE_TEXT_LAYOUTS = """
SELECT CASE WHEN DeliveryDate IS NULL THEN 'null'
            WHEN trim(DeliveryDate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'blank'
            WHEN regexp_full_match(DeliveryDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_date'
            WHEN regexp_full_match(DeliveryDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'us_date'
            WHEN regexp_full_match(DeliveryDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
              THEN 'us_datetime'
            ELSE 'other' END AS LAYOUT,
       CAST(count(*) AS BIGINT) AS ROWS
FROM sales_sheet GROUP BY 1"""

COLUMN_PROFILE = """
WITH counts AS (
  SELECT count(*) AS n,
         count(ProductID) AS c1, count(OrderID) AS c2, count(OrderDate) AS c3, count(OrderPriority) AS c4,
         count(OrderQuantity) AS c5, count(CASE WHEN NOT isnan(Discount) THEN 1 END) AS c6,
         count(CASE WHEN NOT isnan(UnitPrice) THEN 1 END) AS c7,
         count(CASE WHEN NOT isnan(ShippingPrice) THEN 1 END) AS c8,
         count(CASE WHEN NOT isnan(Total) THEN 1 END) AS c9,
         count(CASE WHEN NOT isnan(TotalAfterDiscount) THEN 1 END) AS c10, count(BoxSize) AS c11,
         count(CASE WHEN NOT isnan(ShippingCost) THEN 1 END) AS c12,
         count(CASE WHEN NOT isnan(BoxCost) THEN 1 END) AS c13, count(DeliveryDate) AS c14,
         count(CustomerID) AS c15, count(CustomerName) AS c16, count(CustomerRegion) AS c17,
         count(CustomerSegment) AS c18, count(ProductName) AS c19, count(ProductCategory) AS c20,
         count(CASE WHEN NOT isnan(ProductBaseMargin) THEN 1 END) AS c21,
         count(CASE WHEN NOT isnan(Revenue) THEN 1 END) AS c22
  FROM sales_sheet)
SELECT CAST(p AS INTEGER) AS POSITION, name AS COLUMNNAME, dtype AS DATATYPE,
       CAST(CASE p WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 WHEN 6 THEN c6
            WHEN 7 THEN c7 WHEN 8 THEN c8 WHEN 9 THEN c9 WHEN 10 THEN c10 WHEN 11 THEN c11 WHEN 12 THEN c12
            WHEN 13 THEN c13 WHEN 14 THEN c14 WHEN 15 THEN c15 WHEN 16 THEN c16 WHEN 17 THEN c17
            WHEN 18 THEN c18 WHEN 19 THEN c19 WHEN 20 THEN c20 WHEN 21 THEN c21 ELSE c22 END AS BIGINT) AS NONNULL,
       CAST(n AS BIGINT) AS ROWS
FROM counts, (VALUES (1, 'ProductID', 'bigint'), (2, 'OrderID', 'bigint'), (3, 'OrderDate', 'timestamp_ntz'),
  (4, 'OrderPriority', 'string'), (5, 'OrderQuantity', 'bigint'), (6, 'Discount', 'double'),
  (7, 'UnitPrice', 'double'), (8, 'ShippingPrice', 'double'), (9, 'Total', 'double'),
  (10, 'TotalAfterDiscount', 'double'), (11, 'BoxSize', 'string'), (12, 'ShippingCost', 'double'),
  (13, 'BoxCost', 'double'), (14, 'DeliveryDate', 'string'), (15, 'CustomerID', 'bigint'),
  (16, 'CustomerName', 'string'), (17, 'CustomerRegion', 'string'), (18, 'CustomerSegment', 'string'),
  (19, 'ProductName', 'string'), (20, 'ProductCategory', 'string'), (21, 'ProductBaseMargin', 'double'),
  (22, 'Revenue', 'double')) AS cols(p, name, dtype)
ORDER BY 1"""

STAR_ROUND_TRIP_DIFF = _with("""
sheet_rows AS (
  SELECT ProductID AS PRODUCTID, OrderID AS ORDERID, OrderPriority AS ORDERPRIORITY,
         OrderQuantity AS ORDERQUANTITY, Discount AS DISCOUNT, ShippingPrice AS SHIPPINGPRICE, Total AS TOTAL,
         TotalAfterDiscount AS TOTALAFTERDISCOUNT, BoxSize AS BOXSIZE, ShippingCost AS SHIPPINGCOST,
         BoxCost AS BOXCOST,
         CASE WHEN DeliveryDate IS NULL OR trim(DeliveryDate) = '' THEN NULL
              WHEN regexp_full_match(DeliveryDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strptime(DeliveryDate, '%Y-%m-%d')
              WHEN regexp_full_match(DeliveryDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN strptime(DeliveryDate, '%m/%d/%Y')
              WHEN regexp_full_match(DeliveryDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN strptime(DeliveryDate, '%m/%d/%Y %H:%M')
              ELSE strptime(DeliveryDate, '%m/%d/%Y %H:%M:%S') END AS DELIVERYDATE,
         CustomerID AS CUSTOMERID, Revenue AS REVENUE, UnitPrice AS UNITPRICE, ProductName AS PRODUCTNAME,
         ProductCategory AS PRODUCTCATEGORY, ProductBaseMargin AS PRODUCTBASEMARGIN,
         CustomerName AS CUSTOMERNAME, CustomerRegion AS CUSTOMERREGION, CustomerSegment AS CUSTOMERSEGMENT,
         OrderDate AS ORDERDATE
  FROM (SELECT DISTINCT * FROM sales_sheet)),
tagged AS (SELECT * EXCLUDE (DREV), 1 AS n FROM rev UNION ALL SELECT *, -1 AS n FROM sheet_rows),
diff AS (SELECT * EXCLUDE (n), sum(n) AS d FROM tagged GROUP BY ALL HAVING sum(n) <> 0)
SELECT CASE WHEN d > 0 THEN 'extra' ELSE 'missing' END AS SIDE, CAST(abs(d) AS BIGINT) AS COPIES,
       * EXCLUDE (d) FROM diff""")
