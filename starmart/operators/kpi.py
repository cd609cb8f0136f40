"""Sales KPIs over the joined star.

Every KPI takes the joined table (fact plus dimension attributes, names
normalised) and returns a small DataFrame.  They group first and only then
sort, label or fill months, so windows and sorts run over one row per
month, segment or customer group, never over raw lines.  Grouping keys
must be present: rows with a null key are left out of that KPI.  Revenue
sums skip null and NaN, and an all-missing group sums to 0.  A column
LINECOPIES, if there is one, says how many joined rows a row stands for.

Option strings ignore case and spaces (``"customer segment"`` equals
``"CUSTOMERSEGMENT"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import decimal_sum, money_sum, present
from starmart.functions.months import fill_month_gaps, fill_month_gaps_by_group, month_label, month_start
from starmart.operators.star import COPIES, line_copies
from starmart.session import shared_folder

ORDERDATE = "ORDERDATE"
REVENUE = "REVENUE"
SEGMENT = "CUSTOMERSEGMENT"
CUSTOMERID = "CUSTOMERID"
CUSTOMERNAME = "CUSTOMERNAME"
ORDERID = "ORDERID"

#: Number of salted sub-groups used to rank within large groups.
RANK_SALT = 64


def _revenue(joined: DataFrame) -> Column:
    return money_sum(F.col(REVENUE), line_copies(joined))


def _lines(joined: DataFrame, of: Column | None = None) -> Column:
    """The number of joined rows (for which ``of`` holds)."""
    copies = line_copies(joined)
    return F.coalesce(F.sum(copies if of is None else F.when(of, copies)), F.lit(0))


def _fold(option: str) -> str:
    return option.replace(" ", "").upper()


def _monthly(joined: DataFrame, **aggs: Column) -> DataFrame:
    """Aggregate rows with an order date by calendar month."""
    return (joined.where(F.col(ORDERDATE).isNotNull())
            .groupBy(month_start(F.col(ORDERDATE)).alias("MONTHSTART"))
            .agg(*[v.alias(k) for k, v in aggs.items()]))


def _labelled(df: DataFrame, *measures: str) -> DataFrame:
    return df.select("MONTHSTART", month_label(F.col("MONTHSTART")).alias("MONTH"), *measures) \
        .orderBy("MONTHSTART")


def revenue_by_month(joined: DataFrame) -> DataFrame:
    """MONTHSTART, MONTH, REVENUE for every month from the first to the last."""
    monthly = _monthly(joined, REVENUE=_revenue(joined))
    return _labelled(fill_month_gaps(monthly, "MONTHSTART", {REVENUE: F.col(REVENUE)}), REVENUE)


def monthly_series(joined: DataFrame) -> DataFrame:
    """MONTHSTART, REVENUE, HASORDERS for every month from the first to the last, in one pass over the rows."""
    monthly = fill_month_gaps(_monthly(joined, REVENUE=_revenue(joined)), "MONTHSTART", {REVENUE: F.col(REVENUE)}, "__filled")
    return monthly.select("MONTHSTART", REVENUE, (~F.col("__filled")).alias("HASORDERS"))


def orders_per_month(joined: DataFrame) -> DataFrame:
    """MONTHSTART, MONTH, ORDERSPERMONTH: joined rows per month, empty months 0."""
    return _labelled(_order_counts(joined), "ORDERSPERMONTH")


def _order_counts(joined: DataFrame) -> DataFrame:
    monthly = _monthly(joined, ORDERSPERMONTH=_lines(joined))
    return fill_month_gaps(monthly, "MONTHSTART", {"ORDERSPERMONTH": F.col("ORDERSPERMONTH")})


def running_mean(counts: DataFrame, measure: str, out: str) -> DataFrame:
    """Expanding mean of ``measure`` ordered by MONTHSTART (one row per month)."""
    w = Window.orderBy("MONTHSTART").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("MONTHSTART", F.avg(F.col(measure).cast("double")).over(w).alias(out))


def running_avg_order_volume(joined: DataFrame) -> DataFrame:
    """MONTHSTART, MONTH, AVERAGEGORDERVOLUMEPERMONTH: running mean of monthly counts.

    The column name's stray G is part of the table's agreed layout.
    """
    means = running_mean(_order_counts(joined), "ORDERSPERMONTH", "AVERAGEGORDERVOLUMEPERMONTH")
    return _labelled(means, "AVERAGEGORDERVOLUMEPERMONTH")


def revenue_by_segment(joined: DataFrame) -> DataFrame:
    """CUSTOMERSEGMENT, REVENUE, largest first, ties by segment text."""
    return (joined.where(F.col(SEGMENT).isNotNull())
            .groupBy(SEGMENT).agg(_revenue(joined).alias(REVENUE))
            .orderBy(F.desc(REVENUE), F.asc(SEGMENT)))


def segment_ranking(joined: DataFrame) -> DataFrame:
    """POSITION, CUSTOMERSEGMENT, REVENUE with distinct positions for ties."""
    w = Window.orderBy(F.desc(REVENUE), F.asc(SEGMENT))
    return (revenue_by_segment(joined)
            .select(F.row_number().over(w).cast("int").alias("POSITION"), SEGMENT, REVENUE)
            .orderBy("POSITION"))


def _customers(joined: DataFrame) -> DataFrame:
    return joined.where(F.col(CUSTOMERID).isNotNull() & F.col(CUSTOMERNAME).isNotNull())


def customer_lifetime_revenue(joined: DataFrame) -> DataFrame:
    """CUSTOMERID, CUSTOMERNAME, LIFETIMEREVENUE per id and exact name."""
    return _customers(joined).groupBy(CUSTOMERID, CUSTOMERNAME) \
        .agg(_revenue(joined).alias("LIFETIMEREVENUE"))


def customer_lifetime_volume(joined: DataFrame) -> DataFrame:
    """CUSTOMERID, CUSTOMERNAME, LIFETIMEORDERVOLUME: lines with an order id."""
    return _customers(joined).groupBy(CUSTOMERID, CUSTOMERNAME) \
        .agg(_lines(joined, F.col(ORDERID).isNotNull()).alias("LIFETIMEORDERVOLUME"))


def top_n(df: DataFrame, measure: str, keys: list[str], n: int | None) -> DataFrame:
    """The first ``n`` rows by ``measure`` descending, ties by ``keys`` ascending.

    ``n`` of 0 gives no rows and ``None`` all rows; negative ``n`` is an
    error.  With a bound the plan is a per-partition top-k merged on one
    task (``TakeOrderedAndProject``), not a full sort.
    """
    if n is not None and n < 0:
        raise ValueError(f"n must be 0 or more, or None for all rows; got {n}")
    ordered = df.orderBy(F.desc(measure), *[F.asc(k) for k in keys])
    return ordered if n is None else ordered.limit(n)


def top_customers(joined: DataFrame, n: int | None = 10, by: str = "lifetime revenue") -> DataFrame:
    """Top customers by ``lifetime revenue`` or ``lifetime order volume``."""
    folded = _fold(by)
    if folded == "LIFETIMEREVENUE":
        return top_n(customer_lifetime_revenue(joined), "LIFETIMEREVENUE", [CUSTOMERID, CUSTOMERNAME], n)
    if folded == "LIFETIMEORDERVOLUME":
        return top_n(customer_lifetime_volume(joined), "LIFETIMEORDERVOLUME", [CUSTOMERID, CUSTOMERNAME], n)
    raise ValueError(f"unknown ranking {by!r}; use 'lifetime revenue' or 'lifetime order volume'")


def revenue(joined: DataFrame, by: str = "customer segment") -> DataFrame:
    """Revenue by ``customer segment`` or by ``month``."""
    folded = _fold(by)
    if folded == "CUSTOMERSEGMENT":
        return revenue_by_segment(joined)
    if folded == "MONTH":
        return revenue_by_month(joined)
    raise ValueError(f"unknown grouping {by!r}; use 'customer segment' or 'month'")


def monthly_orders(joined: DataFrame, measure: str = "sum") -> DataFrame:
    """Monthly order lines (``sum``) or their running mean (``average order volume``)."""
    folded = _fold(measure)
    if folded == "SUM":
        return orders_per_month(joined)
    if folded == "AVERAGEORDERVOLUME":
        return running_avg_order_volume(joined)
    raise ValueError(f"unknown measure {measure!r}; use 'sum' or 'average order volume'")


def revenue_by_month_in(joined: DataFrame, start: str, end: str) -> DataFrame:
    """Revenue by month for order dates in ``[start, end)`` (timestamps as text).

    The range is a filter on ORDERDATE, which Spark pushes into the scan of
    the table holding it.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return revenue_by_month(joined.where((F.col(ORDERDATE) >= lo) & (F.col(ORDERDATE) < hi)))


def revenue_by_segment_and_month(joined: DataFrame) -> DataFrame:
    """CUSTOMERSEGMENT, MONTHSTART, REVENUE for every segment and every month."""
    monthly = (joined.where(F.col(SEGMENT).isNotNull() & F.col(ORDERDATE).isNotNull())
               .groupBy(SEGMENT, month_start(F.col(ORDERDATE)).alias("MONTHSTART"))
               .agg(_revenue(joined).alias(REVENUE)))
    return fill_month_gaps_by_group(monthly, SEGMENT, "MONTHSTART", {REVENUE: F.col(REVENUE)}) \
        .orderBy(SEGMENT, "MONTHSTART")


def distinct_orders_per_month(joined: DataFrame) -> DataFrame:
    """MONTHSTART, ORDERS: distinct order ids per month, empty months 0."""
    monthly = _monthly(joined, ORDERS=F.countDistinct(F.col(ORDERID)))
    return fill_month_gaps(monthly, "MONTHSTART", {"ORDERS": F.col("ORDERS")}).orderBy("MONTHSTART")


def average_order_value_per_month(joined: DataFrame) -> DataFrame:
    """MONTHSTART, REVENUE, ORDERS, AVERAGEORDERVALUE (null for empty months)."""
    monthly = _monthly(joined, REVENUE=_revenue(joined), ORDERS=F.countDistinct(F.col(ORDERID)))
    filled = fill_month_gaps(monthly, "MONTHSTART", {REVENUE: F.col(REVENUE), "ORDERS": F.col("ORDERS")})
    return filled.select(
        "MONTHSTART", REVENUE, "ORDERS",
        F.when(F.col("ORDERS") > 0, F.col(REVENUE) / F.col("ORDERS")).alias("AVERAGEORDERVALUE"),
    ).orderBy("MONTHSTART")


def top_within_groups(df: DataFrame, group: list[str], measure: str, keys: list[str], n: int,
                      salt_by: str, position: str = "POSITION") -> DataFrame:
    """Rank rows within each group and keep the first ``n`` (exact).

    A group can be very large (one segment may hold most customers), so the
    ranking runs in two steps: first within ``RANK_SALT`` hash sub-groups of
    each group, keeping ``n`` rows of each, then within the group over those
    survivors.  The overall top ``n`` of a group is always among the top
    ``n`` of its sub-groups, and no task ever sorts a whole large group.
    """
    if n < 0:
        raise ValueError(f"n must be 0 or more; got {n}")
    order = [F.desc(measure)] + [F.asc(k) for k in keys]
    salt = F.pmod(F.xxhash64(F.col(salt_by)), F.lit(RANK_SALT))
    salted = df.withColumn("__salt", salt)
    first = salted.withColumn("__r", F.row_number().over(Window.partitionBy(*group, "__salt").orderBy(*order))) \
        .where(F.col("__r") <= n).drop("__r", "__salt")
    return first.withColumn(position, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int")) \
        .where(F.col(position) <= n)


def top_customers_per_segment(joined: DataFrame, n: int = 10) -> DataFrame:
    """CUSTOMERSEGMENT, POSITION, CUSTOMERID, CUSTOMERNAME, SEGMENTREVENUE."""
    groups = (_customers(joined).where(F.col(SEGMENT).isNotNull())
              .groupBy(SEGMENT, CUSTOMERID, CUSTOMERNAME)
              .agg(_revenue(joined).alias("SEGMENTREVENUE")))
    ranked = top_within_groups(groups, [SEGMENT], "SEGMENTREVENUE", [CUSTOMERID, CUSTOMERNAME], n, CUSTOMERID)
    return ranked.select(SEGMENT, "POSITION", CUSTOMERID, CUSTOMERNAME, "SEGMENTREVENUE") \
        .orderBy(SEGMENT, "POSITION")


GROUP_COLUMNS = (ORDERDATE, SEGMENT, CUSTOMERID, CUSTOMERNAME)


def null_group_keys(joined: DataFrame) -> DataFrame:
    """GROUPCOLUMN, NULLROWS, NULLREVENUE for the four KPI grouping columns.

    One pass over the joined rows computes all four counts and sums.
    """
    aggs = []
    for c in GROUP_COLUMNS:
        is_null = F.col(c).isNull()
        aggs.append(_lines(joined, is_null).alias(f"{c}__rows"))
        aggs.append(money_sum(F.when(is_null, F.col(REVENUE)), line_copies(joined)).alias(f"{c}__rev"))
    wide = joined.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("GROUPCOLUMN"), F.col(f"{c}__rows").alias("NULLROWS"),
                 F.col(f"{c}__rev").alias("NULLREVENUE")) for c in GROUP_COLUMNS]))
    return wide.select(stacked.alias("s")).select("s.*")


CUBE_COLUMNS = ("PRODUCTCATEGORY", "CUSTOMERREGION", SEGMENT, "MONTHSTART")


def sales_cube(joined: DataFrame) -> DataFrame:
    """REVENUE and distinct ORDERS for all combinations of category, region, segment and month.

    All subtotals are included; null in a group column means all its values.
    Rows that lack a value are left out where they would be grouped by it.
    Lines are first added up per order.  Orders that hold the same combinations of values are then counted
    together, so the sixteen groupings see one row per kind of order and combination in it.
    """
    month = month_start(F.col(ORDERDATE)).alias("MONTHSTART")
    parts = (joined.select(ORDERID, *CUBE_COLUMNS[:3], month, REVENUE, line_copies(joined).alias("__m")).repartition(ORDERID)
             .groupBy(ORDERID, *CUBE_COLUMNS).agg(decimal_sum(F.col(REVENUE), F.col("__m")).alias("__rev")))
    orders = parts.groupBy(ORDERID).agg(F.array_sort(F.collect_list(F.struct(*CUBE_COLUMNS, "__rev"))).alias("__parts"))
    kind = F.transform("__parts", lambda part: F.struct(*[part[c].alias(c) for c in CUBE_COLUMNS]))
    kinds = (orders.select(F.col(ORDERID).isNotNull().cast("bigint").alias("__n"), kind.alias("__kind"), F.posexplode("__parts").alias("__at", "__part"))
             .groupBy("__kind", "__at").agg(F.sum("__part.__rev").alias("__rev"), F.sum("__n").alias("__n")))

    def group(part: Column, kept: int) -> Column:
        return F.struct(*[(part[c] if kept >> i & 1 else F.lit(None).cast("date" if c == "MONTHSTART" else "string")).alias(c)
                          for i, c in enumerate(CUBE_COLUMNS)])

    def grouping(kept: int) -> Column:
        """The group of a part, and whether it is the order's first part in that group."""
        own = group(F.col("__own"), kept)
        first = F.array_position(F.transform("__kind", lambda part: group(part, kept)), own) == F.col("__at") + 1
        whole = F.lit(True)
        for i, c in enumerate(CUBE_COLUMNS):
            whole = whole & F.col("__own")[c].isNotNull() if kept >> i & 1 else whole
        return F.struct(F.lit(kept).alias("kept"), own.alias("group"), first.alias("first"), whole.alias("whole"))

    groups = (kinds.withColumn("__own", F.col("__kind")[F.col("__at")])
              .select("__rev", "__n", F.explode(F.array(*map(grouping, range(1 << len(CUBE_COLUMNS))))).alias("__g")).where("__g.whole"))
    return (groups.groupBy("__g.kept", "__g.group")
            .agg(F.coalesce(F.sum("__rev"), F.lit(0)).cast("double").alias(REVENUE),
                 F.sum(F.when(F.col("__g.first"), F.col("__n")).otherwise(0)).alias("ORDERS"))
            .select("group.*", REVENUE, "ORDERS"))


KPI_NAMES = ("revenue_by_month", "orders_per_month", "running_avg_order_volume",
             "revenue_by_segment", "top_customers_by_revenue", "top_customers_by_volume")


def kpi_report(joined: DataFrame, n: int = 10) -> DataFrame:
    """All six KPIs stacked in one long table from a single pass.

    One grouping-sets aggregate over the joined rows yields the monthly,
    segment and customer groups together (the joined table is read once);
    the aggregate is checkpointed and each KPI is derived from it.  Columns: KPI,
    POSITION, MONTHSTART, CUSTOMERSEGMENT, CUSTOMERID, CUSTOMERNAME, VALUE.
    """
    month = month_start(F.col(ORDERDATE)).alias("MONTHSTART")
    base = joined.select(month, SEGMENT, CUSTOMERID, CUSTOMERNAME, ORDERID, REVENUE, line_copies(joined).alias(COPIES))
    sets = base.groupingSets([["MONTHSTART"], [SEGMENT], [CUSTOMERID, CUSTOMERNAME]],
                             "MONTHSTART", SEGMENT, CUSTOMERID, CUSTOMERNAME) \
        .agg(F.grouping_id().alias("__gid"), decimal_sum(F.col(REVENUE), F.col(COPIES)).alias("__rev"),
             _lines(base).alias("__rows"), _lines(base, F.col(ORDERID).isNotNull()).alias("__orders"))
    sets = sets.withColumn("__rev", F.coalesce(F.col("__rev"), F.lit(0).cast("decimal(38,6)")).cast("double"))
    # Every KPI below derives from ``sets``, one row per month, segment or
    # customer group.  Checkpointing it (to the session's checkpoint folder)
    # runs the star join and the aggregate once instead of once per branch.
    shared_folder(joined.sparkSession)
    sets = sets.checkpoint(eager=True)
    # grouping_id bits follow the column order MONTHSTART, SEGMENT, CUSTOMERID, CUSTOMERNAME.
    monthly = sets.where((F.col("__gid") == 0b0111) & F.col("MONTHSTART").isNotNull()) \
        .select("MONTHSTART", F.col("__rev").alias(REVENUE), F.col("__rows").alias("ORDERSPERMONTH"))
    segments = sets.where((F.col("__gid") == 0b1011) & F.col(SEGMENT).isNotNull()) \
        .select(SEGMENT, F.col("__rev").alias(REVENUE))
    customers = sets.where((F.col("__gid") == 0b1100) & F.col(CUSTOMERID).isNotNull()
                           & F.col(CUSTOMERNAME).isNotNull()) \
        .select(CUSTOMERID, CUSTOMERNAME, F.col("__rev").alias("LIFETIMEREVENUE"),
                F.col("__orders").alias("LIFETIMEORDERVOLUME"))
    filled = fill_month_gaps(monthly, "MONTHSTART",
                             {REVENUE: F.col(REVENUE), "ORDERSPERMONTH": F.col("ORDERSPERMONTH")})
    means = running_mean(filled, "ORDERSPERMONTH", "AVG")

    def stacked(name: str, df: DataFrame, value: str, order: list[Column], **keys: Column) -> DataFrame:
        cols = {"MONTHSTART": F.lit(None).cast("date"), SEGMENT: F.lit(None).cast("string"),
                CUSTOMERID: F.lit(None).cast("bigint"), CUSTOMERNAME: F.lit(None).cast("string")}
        cols.update(keys)
        return df.select(F.lit(name).alias("KPI"),
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("POSITION"),
                         *[v.alias(k) for k, v in cols.items()],
                         F.col(value).cast("double").alias("VALUE"))

    by_month = [F.asc("MONTHSTART")]
    cust_keys = [F.asc(CUSTOMERID), F.asc(CUSTOMERNAME)]
    parts = [
        stacked("revenue_by_month", filled, REVENUE, by_month, MONTHSTART=F.col("MONTHSTART")),
        stacked("orders_per_month", filled, "ORDERSPERMONTH", by_month, MONTHSTART=F.col("MONTHSTART")),
        stacked("running_avg_order_volume", means, "AVG", by_month, MONTHSTART=F.col("MONTHSTART")),
        stacked("revenue_by_segment", segments, REVENUE, [F.desc(REVENUE), F.asc(SEGMENT)],
                CUSTOMERSEGMENT=F.col(SEGMENT)),
        stacked("top_customers_by_revenue",
                top_n(customers, "LIFETIMEREVENUE", [CUSTOMERID, CUSTOMERNAME], n),
                "LIFETIMEREVENUE", [F.desc("LIFETIMEREVENUE")] + cust_keys,
                CUSTOMERID=F.col(CUSTOMERID), CUSTOMERNAME=F.col(CUSTOMERNAME)),
        stacked("top_customers_by_volume",
                top_n(customers, "LIFETIMEORDERVOLUME", [CUSTOMERID, CUSTOMERNAME], n),
                "LIFETIMEORDERVOLUME", [F.desc("LIFETIMEORDERVOLUME")] + cust_keys,
                CUSTOMERID=F.col(CUSTOMERID), CUSTOMERNAME=F.col(CUSTOMERNAME)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
