"""Forecasts, segmentation and risk scores fitted with Spark ML on warehouse data."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.sources.tables import read_table, write_table


# -- demand forecast ----------------------------------------------------------------

def daily_units(sales: DataFrame) -> DataFrame:
    s = sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                    & F.col("transaction_datetime").isNotNull() & F.col("quantity").isNotNull())
    return s.groupBy("store_id", "product_id", F.to_date("transaction_datetime").alias("day")).agg(
        F.sum("quantity").cast("double").alias("units"))


def fit_weekday_profile(units: DataFrame, cutoff: dt.date, weeks: int = 4, min_units: float = 20.0,
                        activity_days: int = 90) -> DataFrame:
    """The fitted model: per branch, item and weekday, mean daily units over the last ``weeks`` weeks.

    Only data up to ``cutoff`` is used. Days without sales count as zero.
    Pairs qualify with at least ``min_units`` units in the ``activity_days``
    ending on the cutoff.
    """
    start = cutoff - dt.timedelta(days=7 * weeks - 1)
    active_from = cutoff - dt.timedelta(days=activity_days - 1)
    train = units.where(F.col("day") <= F.lit(cutoff))
    pairs = (train.where(F.col("day") >= F.lit(active_from)).groupBy("store_id", "product_id")
             .agg(F.sum("units").alias("_recent")).where(F.col("_recent") >= min_units)
             .select("store_id", "product_id"))
    recent = train.where(F.col("day") >= F.lit(start)).groupBy(
        "store_id", "product_id", F.weekday("day").alias("weekday")).agg(F.sum("units").alias("_sum"))
    weekdays = pairs.crossJoin(F.broadcast(pairs.sparkSession.range(7).select(
        F.col("id").cast("int").alias("weekday"))))
    return weekdays.join(recent, ["store_id", "product_id", "weekday"], "left").select(
        "store_id", "product_id", "weekday",
        (F.coalesce(F.col("_sum"), F.lit(0.0)) / weeks).alias("mean_units"))


def forecast(model: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    spark = model.sparkSession
    days = spark.createDataFrame([(start, end)], "s date, e date").select(
        F.explode(F.sequence("s", "e")).alias("forecast_date"))
    grid = model.join(F.broadcast(days.withColumn("weekday", F.weekday("forecast_date"))), "weekday")
    return grid.select("store_id", "product_id", "forecast_date",
                       F.greatest(F.col("mean_units"), F.lit(0.0)).alias("forecast_units"))


def demand_forecast_product_store(spark: SparkSession, sales: DataFrame, model_path: str,
                                  cutoff: dt.date = dt.date(2025, 10, 31),
                                  horizon_end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Daily unit forecasts per branch and item after the cutoff, from a stored weekday profile."""
    write_table(fit_weekday_profile(daily_units(sales), cutoff), model_path)
    return forecast(read_table(spark, model_path), cutoff + dt.timedelta(days=1), horizon_end)


# -- branch segmentation --------------------------------------------------------------

def store_sales_clustering(sales: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group branches by their share of revenue per weekday and per hour (KMeans on 31 shares)."""
    s = sales.where(F.col("store_id").isNotNull() & F.col("transaction_datetime").isNotNull())
    ts = F.col("transaction_datetime")
    per_store = s.groupBy("store_id").agg(
        *[F.sum(F.when(F.weekday(ts) == d, F.col("line_total")).otherwise(0.0)).alias(f"wd{d}") for d in range(7)],
        *[F.sum(F.when(F.hour(ts) == h, F.col("line_total")).otherwise(0.0)).alias(f"h{h}") for h in range(24)],
        F.sum("line_total").alias("_total"))
    feats = [f"wd{d}" for d in range(7)] + [f"h{h}" for h in range(24)]
    shares = per_store.select("store_id", *[(F.col(c) / F.nullif(F.col("_total"), F.lit(0.0))).alias(c)
                                            for c in feats]).na.fill(0.0)
    n = shares.count()
    pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                            KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(shares)
    out = model.transform(shares)
    peak_hour = F.array_position(F.array(*[F.col(f"h{h}") for h in range(24)]),
                                 F.array_max(F.array(*[F.col(f"h{h}") for h in range(24)]))) - 1
    return out.select("store_id", F.col("cluster").cast("int"), peak_hour.cast("int").alias("peak_hour"),
                      (F.col("wd5") + F.col("wd6")).alias("weekend_share"))


# -- waste risk -------------------------------------------------------------------------

def batch_features(dim_batches: DataFrame, dim_ingredients: DataFrame, dim_stores: DataFrame,
                   movements: DataFrame) -> DataFrame:
    """One row per batch: its features and the day of the first waste movement booked against it, if any."""
    wasted = (movements.where(F.lower(F.col("transaction_type")) == "waste").where(F.col("batch_id").isNotNull())
              .groupBy("batch_id").agg(F.min("transaction_date").alias("first_wasted")))
    ing = dim_ingredients.select("ingredient_id", "category", "shelf_life_days", "is_perishable")
    st = dim_stores.select("store_id", "waste_rate", "store_profile")
    b = dim_batches.join(ing, "ingredient_id", "left").join(st, "store_id", "left").join(wasted, "batch_id", "left")
    life = F.datediff("expiry_date", "received_date")
    return b.select(
        "batch_id", "store_id", "ingredient_id", "received_date", "first_wasted",
        F.coalesce(F.col("category"), F.lit("unknown")).alias("category"),
        F.coalesce(F.col("store_profile"), F.lit("unknown")).alias("store_profile"),
        F.coalesce(life.cast("double"), F.lit(0.0)).alias("life_days"),
        F.coalesce(F.col("shelf_life_days").cast("double"), F.lit(0.0)).alias("shelf_life"),
        F.coalesce(F.col("is_perishable").cast("double"), F.lit(0.0)).alias("perishable"),
        F.coalesce(F.log1p(F.greatest(F.col("quantity_received").cast("double"), F.lit(0.0))),
                   F.lit(0.0)).alias("log_qty"),
        F.coalesce(F.col("cost_per_unit"), F.lit(0.0)).alias("unit_cost"),
        F.coalesce(F.col("waste_rate"), F.lit(0.0)).alias("store_waste_rate"))


def waste_risk_classifier(features: DataFrame, model_path: str, split: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Score batches by their risk of ending partly wasted.

    A logistic regression is trained on batches received before ``split``, with the
    waste booked by then, so nothing later is known to it. It is stored under
    ``model_path`` and scores the batches received from then on; ``wasted`` says
    whether they have been wasted since (1.0 or 0.0).
    """
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("category", "store_profile")]
    enc = OneHotEncoder(inputCols=["category_ix", "store_profile_ix"], outputCols=["category_v", "store_profile_v"],
                        handleInvalid="keep")
    num = ["life_days", "shelf_life", "perishable", "log_qty", "unit_cost", "store_waste_rate"]
    asm = VectorAssembler(inputCols=num + ["category_v", "store_profile_v"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    known = F.coalesce(F.col("first_wasted") < F.lit(split), F.lit(False))
    train = features.where(F.col("received_date") < F.lit(split)).withColumn("label", known.cast("double"))
    model = Pipeline(stages=[*idx, enc, asm, scale, lr]).fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(features.where(~(F.col("received_date") < F.lit(split))
                                            | F.col("received_date").isNull()))
    from pyspark.ml.functions import vector_to_array
    return scored.select("batch_id", "store_id", "ingredient_id", "received_date",
                         vector_to_array("probability")[1].alias("waste_risk"),
                         F.col("first_wasted").isNotNull().cast("double").alias("wasted"))
