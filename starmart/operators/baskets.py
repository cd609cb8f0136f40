"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(lines: DataFrame, order_col: str = "ORDERID", product_col: str = "PRODUCTID") -> DataFrame:
    """Pairs of products with an order in common: PRODUCTA, PRODUCTB, ORDERS, LIFT.

    A product counts once per order.  LIFT compares the orders with both to
    what chance would give, 1 meaning no relation.  Lines without an order or
    product are left out.

    The lines are shuffled once, by order; removing repeats and pairing both
    use that partitioning.  Most pairs are rare, so they are shuffled before they are counted:
    counting them first would only fill memory.
    """
    lines = lines.select(F.col(order_col).alias("__order"), F.col(product_col).alias("PRODUCTA")).dropna()
    baskets = lines.repartition("__order").distinct()
    pairs = (baskets.join(baskets.withColumnRenamed("PRODUCTA", "PRODUCTB"), "__order")
             .where("PRODUCTA < PRODUCTB").repartition("PRODUCTA", "PRODUCTB").groupBy("PRODUCTA", "PRODUCTB").agg(F.count("*").alias("ORDERS")))
    orders = lines.agg(F.countDistinct("__order")).first()[0]
    sold = baskets.groupBy("PRODUCTA").agg(F.count("*").alias("__a"))
    sold_too = sold.select(F.col("PRODUCTA").alias("PRODUCTB"), F.col("__a").alias("__b"))
    lift = F.col("ORDERS") * F.lit(orders) / F.col("__a") / F.col("__b")
    return (pairs.join(sold, "PRODUCTA").join(sold_too, "PRODUCTB")
            .select("PRODUCTA", "PRODUCTB", "ORDERS", lift.alias("LIFT")))
