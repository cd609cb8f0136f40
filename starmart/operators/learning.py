"""Purchase-behaviour learning with Spark ML: clusters, segments, forecasts.

Features are computed per customer id with DataFrame aggregates (lifetime
revenue, order lines, distinct orders, recency in days before the last
order date in the data), so model fitting sees one row per customer, or
one row per month for the forecast, never raw lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler, IndexToString
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import money_sum
from starmart.operators.star import line_copies
from starmart.session import saved

FEATURES = ["LIFETIMEREVENUE", "LIFETIMEORDERVOLUME", "ORDERS", "RECENCYDAYS"]


def customer_features(joined: DataFrame) -> DataFrame:
    """CUSTOMERID with lifetime revenue, lines, distinct orders and recency."""
    last_day = F.lit(joined.agg(F.max(F.col("ORDERDATE").cast("date"))).first()[0]).cast("date")
    per_customer = (joined.where(F.col("CUSTOMERID").isNotNull())
                    .groupBy("CUSTOMERID")
                    .agg(money_sum(F.col("REVENUE"), line_copies(joined)).alias("LIFETIMEREVENUE"),
                         F.sum(line_copies(joined)).cast("double").alias("LIFETIMEORDERVOLUME"),
                         F.countDistinct("ORDERID").cast("double").alias("ORDERS"),
                         F.max(F.col("ORDERDATE").cast("date")).alias("LASTORDER")))
    return per_customer.withColumn(
        "RECENCYDAYS", F.coalesce(F.datediff(last_day, F.col("LASTORDER")).cast("double"), F.lit(-1.0))) \
        .drop("LASTORDER")


def customer_clusters(joined: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """CUSTOMERID, features and CLUSTER from k-means on standardised features."""
    features = saved(customer_features(joined), "customer-features")  # fitting reads them many times
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="CLUSTER"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select("CUSTOMERID", *FEATURES, F.col("CLUSTER").cast("int"))


def customer_segments(joined: DataFrame) -> DataFrame:
    """Each customer's most frequent segment, folded for case and spaces."""
    folded = F.initcap(F.lower(F.trim(F.col("CUSTOMERSEGMENT"))))
    counts = (joined.where(F.col("CUSTOMERID").isNotNull() & F.col("CUSTOMERSEGMENT").isNotNull())
              .groupBy("CUSTOMERID", folded.alias("SEGMENT")).agg(F.sum(line_copies(joined)).alias("__n")))
    best = counts.groupBy("CUSTOMERID").agg(
        F.max(F.struct(F.col("__n"), F.col("SEGMENT"))).alias("__b"))
    return best.select("CUSTOMERID", F.col("__b.SEGMENT").alias("SEGMENT"))


def held_out(col: str, fraction: float = 0.2) -> F.Column:
    """A stable split by hashed id: true for about ``fraction`` of the ids."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(1000)) < F.lit(int(fraction * 1000))


def segment_classifier(joined: DataFrame, seed: int = 42) -> DataFrame:
    """Train a random forest on 80% of customers; predict every customer.

    Returns CUSTOMERID, SEGMENT (recorded), PREDICTED and HELDOUT (true for
    customers not used in training).
    """
    data = customer_features(joined).join(customer_segments(joined), "CUSTOMERID") \
        .withColumn("HELDOUT", held_out("CUSTOMERID"))
    data = saved(data, "customer-segments")  # fitting reads them many times
    indexer = StringIndexer(inputCol="SEGMENT", outputCol="__label", handleInvalid="keep").fit(data)
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=FEATURES, outputCol="__features"),
        RandomForestClassifier(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                               numTrees=50, maxDepth=6, seed=seed),
        IndexToString(inputCol="__pred", outputCol="PREDICTED", labels=indexer.labels),
    ])
    model = pipeline.fit(data.where(~F.col("HELDOUT")))
    return model.transform(data).select("CUSTOMERID", "SEGMENT", "PREDICTED", "HELDOUT")


def forecast_backtest(monthly: DataFrame, least: int = 6) -> DataFrame:
    """Forecast each month from the earlier ones alone, beside the latest earlier revenue.

    ``monthly`` is as for :func:`revenue_forecast`.  Months without orders are left
    out, and so are those with fewer than ``least`` earlier months.  Returns
    MONTHSTART, REVENUE, FORECAST and BASELINE.
    """
    spark = monthly.sparkSession
    known = monthly.where("HASORDERS").select("MONTHSTART", "REVENUE", "HASORDERS")
    rows = known.orderBy("MONTHSTART").collect()  # one row per month
    out = []
    for at in range(least, len(rows)):
        month, last = rows[at].MONTHSTART, rows[at - 1].MONTHSTART
        ahead = 12 * (month.year - last.year) + month.month - last.month
        forecast = revenue_forecast(spark.createDataFrame(rows[:at], known.schema), ahead)
        predicted = forecast.where(F.col("MONTHSTART") == F.lit(month)).first().FORECAST
        out.append((month, rows[at].REVENUE, predicted, rows[at - 1].REVENUE))
    return spark.createDataFrame(out, "MONTHSTART date, REVENUE double, FORECAST double, BASELINE double")


def revenue_forecast(monthly: DataFrame, horizon: int = 6) -> DataFrame:
    """Linear trend plus month-of-year effects fitted to a monthly series.

    ``monthly`` has MONTHSTART, REVENUE and HASORDERS (one row per month).
    Months without orders are no evidence of zero revenue and stay out of the fit.  Returns the
    history and ``horizon`` further months: MONTHSTART, REVENUE (null for
    future months) and FORECAST.
    """
    first = F.min("MONTHSTART").over(Window.partitionBy())
    indexed = monthly.withColumn("T", F.months_between(F.col("MONTHSTART"), first).cast("double"))
    last = indexed.agg(F.max("MONTHSTART").alias("LAST"), F.max("T").alias("TMAX"))
    future = last.select(F.posexplode(F.sequence(F.lit(1), F.lit(horizon))).alias("__i", "STEP"), "LAST", "TMAX") \
        .select(F.add_months(F.col("LAST"), F.col("STEP")).alias("MONTHSTART"),
                F.lit(None).cast("double").alias("REVENUE"), F.lit(False).alias("HASORDERS"), (F.col("TMAX") + F.col("STEP")).alias("T"))
    series = indexed.select("MONTHSTART", "REVENUE", "HASORDERS", "T").unionByName(future)
    moy = F.month("MONTHSTART")
    feats = series.select("*", *[(moy == m).cast("double").alias(f"M{m}") for m in range(2, 13)])
    assembler = VectorAssembler(inputCols=["T"] + [f"M{m}" for m in range(2, 13)], outputCol="__x")
    data = assembler.transform(feats)
    model = LinearRegression(featuresCol="__x", labelCol="REVENUE", predictionCol="FORECAST",
                             regParam=0.1, elasticNetParam=0.0).fit(data.where("HASORDERS"))
    return model.transform(data).select("MONTHSTART", "REVENUE", "FORECAST").orderBy("MONTHSTART")
