"""Models on trip tables: a linear tip model, gradient-boosted trip
durations, likely payment types, and forecasts of trips per day and of pickups
per zone and hour."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.ml.common import model_path, regression_metrics, split_flag, spread_rows
from faresight.plans.trips import trip_fact_from_tables
from faresight.sources.tables import read_table

TIP_FEATURES = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
                "tolls_amount"]


def tip_training_rows(yellow: DataFrame) -> DataFrame:
    """Rows with a tip and every feature, tagged ``train`` or ``eval``."""
    complete = F.col("tip_amount").isNotNull()
    for c in TIP_FEATURES:
        complete = complete & F.col(c).isNotNull()
    rows = yellow.where(complete).select(*[F.col(c).cast("double") for c in TIP_FEATURES],
                                         F.col("tip_amount").cast("double"), "tpep_pickup_datetime",
                                         "tpep_dropoff_datetime")
    return rows.withColumn("split", split_flag(rows.columns))


def train_linear(rows: DataFrame, features: list[str], label: str) -> PipelineModel:
    """Linear regression by the normal equations: the Gram matrix is a sum
    of per-row outer products, aggregated across tasks."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(rows)


def predict_column(model: PipelineModel, df: DataFrame, features: list[str], name: str) -> DataFrame:
    """Input columns plus ``name``; rows with a null feature get null."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(df)
    return scored.withColumn(name, F.when(complete, F.col("prediction"))).drop("features", "prediction")


def train_tip_model(spark: SparkSession, yellow: DataFrame, path: str) -> DataFrame:
    """Train on the train split, save the model to ``path``, and report
    metrics on both splits."""
    rows = tip_training_rows(yellow)
    model = train_linear(rows.where(F.col("split") == "train"), TIP_FEATURES, "tip_amount")
    model.write().overwrite().save(path)
    pred = PipelineModel.load(path).transform(rows)
    return regression_metrics(pred, "tip_amount")


def train_tip_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear tip model on yellow trips, store it, report its metrics per split."""
    return train_tip_model(spark, read_table(spark, data_dir, "yellow_trips"), model_path(spark, "tip", data_dir))


def predict_tip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored tip model to every yellow row (training it first if
    no model is stored for this data)."""
    from faresight.operators.loads import table_exists

    path = model_path(spark, "tip", data_dir)
    yellow = read_table(spark, data_dir, "yellow_trips")
    if not table_exists(spark, f"{path}/stages"):
        train_tip_model(spark, yellow, path)
    model = PipelineModel.load(path)
    rows = yellow.select("tpep_pickup_datetime", "tip_amount", *TIP_FEATURES)
    scored = predict_column(model, rows, TIP_FEATURES, "predicted_tip_amount")
    return scored.select("tpep_pickup_datetime", "PULocationID", "fare_amount", "tip_amount", "predicted_tip_amount")


DURATION_FEATURES = ["trip_distance", "pickup_location_id", "dropoff_location_id", "pickup_hour", "pickup_weekday"]


def duration_rows(fact: DataFrame, max_minutes: int = 180) -> DataFrame:
    rows = fact.where(F.col("trip_duration_minutes").between(0, max_minutes)).select(
        F.coalesce(F.col("trip_distance"), F.lit(0.0)).alias("trip_distance"),
        F.coalesce(F.col("pickup_location_id"), F.lit(-1)).cast("double").alias("pickup_location_id"),
        F.coalesce(F.col("dropoff_location_id"), F.lit(-1)).cast("double").alias("dropoff_location_id"),
        F.hour("pickup_datetime").cast("double").alias("pickup_hour"),
        F.dayofweek("pickup_datetime").cast("double").alias("pickup_weekday"),
        F.col("trip_duration_minutes").cast("double").alias("duration"), "trip_id")
    return rows.withColumn("split", split_flag(["trip_id"]))


def duration_boosted_trees_job(spark: SparkSession, data_dir: str, max_iter: int = 15) -> DataFrame:
    """Gradient-boosted trees for trip minutes; RMSE of the model and of the
    training mean on both splits."""
    rows = duration_rows(trip_fact_from_tables(spark, data_dir))
    path = model_path(spark, "duration_rows", data_dir)
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    train = rows.where(F.col("split") == "train")
    assembler = VectorAssembler(inputCols=DURATION_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="duration", maxIter=max_iter, maxDepth=5, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(spread_rows(train))
    mean = train.agg(F.avg("duration")).first()[0]
    pred = model.transform(rows)
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("duration") - F.col("prediction")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("duration") - mean) ** 2)).alias("baseline_rmse"))


def daily_counts(yellow: DataFrame, start: str, end: str) -> DataFrame:
    """Rows per pickup date for every date in ``[start, end]``, 0 for a day
    without trips (the counts are aggregated, then matched to the calendar
    of the range)."""
    d = F.to_date("tpep_pickup_datetime")
    counts = (yellow.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
              .groupBy(d.alias("day")).agg(F.count(F.lit(1)).alias("trips")))
    calendar = yellow.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    return calendar.join(counts, "day", "left").select("day", F.coalesce("trips", F.lit(0)).alias("trips"))


def forecast_daily(history: DataFrame, horizon: int = 14, window: int = 28, z: float = 1.645,
                   last_day: str | None = None) -> DataFrame:
    """Forecast = level of the last ``window`` days times a weekday factor
    (each weekday's mean over the last eight weeks, relative to their mean, but at least half and at most
    twice), with a normal interval from the spread of the
    last ``window`` days around their own fitted values.  Works on the daily
    table (one row per day)."""
    last = history.agg(F.max("day")).first()[0] if last_day is None else F.lit(last_day).cast("date")
    recent = history.where(F.col("day") > F.date_sub(F.lit(last), window))
    level = recent.agg(F.avg("trips")).first()[0]
    eight = history.where(F.col("day") > F.date_sub(F.lit(last), 56))
    wk = eight.groupBy(F.dayofweek("day").alias("dow")).agg(F.avg("trips").alias("m"))
    wk = wk.withColumn("factor", F.col("m") / F.avg("m").over(Window.partitionBy()))
    fitted = recent.join(wk, F.dayofweek("day") == F.col("dow"), "left").withColumn(
        "fit", level * F.coalesce(F.col("factor"), F.lit(1.0)))
    spread = fitted.agg(F.stddev_pop(F.col("trips") - F.col("fit"))).first()[0]
    days = history.agg(F.lit(last).cast("date").alias("last")).select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("forecast_date"))
    out = days.join(wk, F.dayofweek("forecast_date") == F.col("dow"), "left").withColumn(
        "forecast", level * F.least(F.greatest(F.coalesce(F.col("factor"), F.lit(1.0)), F.lit(0.5)), F.lit(2.0)))
    half = z * (spread or 0.0)
    return out.select("forecast_date", "forecast",
                      F.greatest(F.col("forecast") - half, F.lit(0.0)).alias("lower"),
                      (F.col("forecast") + half).alias("upper"))


def forecast_daily_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily yellow trips forecast for the two weeks after 2024, with 90% bounds."""
    history = daily_counts(read_table(spark, data_dir, "yellow_trips", ["tpep_pickup_datetime"]),
                           "2024-01-01", "2024-12-31")
    return forecast_daily(history, last_day="2024-12-31")


WEEK_HOURS = 7 * 24


def forecast_zone_demand(yellow: DataFrame, start: str, end: str, prior_weeks: int = 8) -> DataFrame:
    """Pickups expected per location and hour in the week from ``end``, learned
    from ``[start, end)``, beside the actual ones.

    The forecast is the location's mean for that hour of the week.  Where there
    are few trips such a mean says little, so ``prior_weeks`` more weeks are
    added to it in which the location has its share of all pickups of that hour.
    Trips without a location are left out: no vehicle can be sent there.
    """
    def hour_number(time: Column) -> Column:
        return F.floor(F.unix_seconds(time.cast("timestamp")) / 3600)

    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    hour = hour_number(F.col("tpep_pickup_datetime")) - hour_number(last)
    trips = yellow.where((F.col("tpep_pickup_datetime") >= first) & (hour < WEEK_HOURS) & F.col("PULocationID").isNotNull())
    counts = trips.groupBy("PULocationID", F.pmod(hour, F.lit(WEEK_HOURS)).alias("slot")).agg(
        F.count_if(hour < 0).alias("seen"), F.count_if(hour >= 0).alias("actual"))
    of_zone = counts.groupBy("PULocationID").agg(F.sum("seen").alias("zone_seen")).where("zone_seen > 0")
    slots = yellow.sparkSession.range(WEEK_HOURS).withColumnRenamed("id", "slot").join(
        counts.groupBy("slot").agg(F.sum("seen").alias("slot_seen")), "slot", "left")
    total = counts.agg(F.sum("seen")).scalar()
    weeks = F.floor((hour_number(last) - hour_number(first) + F.col("slot")) / WEEK_HOURS)
    expected = F.col("zone_seen") / total * F.coalesce("slot_seen", F.lit(0)) / F.greatest(weeks, F.lit(1))
    every_hour = of_zone.withColumn("slot", F.explode(F.sequence(*(F.lit(i).cast("bigint") for i in (0, WEEK_HOURS - 1)))))
    return (every_hour.join(slots, "slot").join(counts, ["PULocationID", "slot"], "left").select(
        "PULocationID", (last + F.make_dt_interval(F.lit(0), F.col("slot").cast("int"))).alias("forecast_hour"),
        ((F.coalesce("seen", F.lit(0)) + prior_weeks * expected) / (weeks + prior_weeks)).alias("forecast"),
        F.coalesce("actual", F.lit(0)).alias("actual")))


def forecast_zone_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow pickups per zone and hour for the last week of 2024, learned from the year before it."""
    return forecast_zone_demand(read_table(spark, data_dir, "yellow_trips", ["tpep_pickup_datetime", "PULocationID"]),
                                "2024-01-01 00:00:00", "2024-12-25 00:00:00")


PAYMENT_FEATURES = ["tip_amount", "fare_amount", "total_amount", "extra", "tolls_amount", "trip_distance",
                    "passenger_count"]


def classify_payment_type(yellow: DataFrame, payments: DataFrame, path: str) -> DataFrame:
    """The likely payment type of every trip, from a decision tree trained on
    trips whose code is listed in ``payments`` and not 0, and stored at ``path``.

    A fifth of these, chosen by a hash of times, place and amount, is held out.
    A missing feature counts as 0.  With fewer than two different codes to learn
    from there is no tree: every trip gets the only code, or null if there is none.
    """
    listed = payments.select(F.col("payment_type").cast("bigint").alias("listed")).where("listed != 0").distinct()
    split = split_flag(["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "total_amount"])
    known = F.col("listed").isNotNull()
    rows = yellow.join(listed, F.col("payment_type") == F.col("listed"), "left").select(
        "tpep_pickup_datetime", "PULocationID", "total_amount", "payment_type", known.alias("known"),
        (known & (split == "eval")).alias("held_out"),
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f"_{c}") for c in PAYMENT_FEATURES])
    learned = rows.where("known and not held_out")
    names = StringIndexer(inputCol="payment_type", outputCol="label").fit(learned)
    result = ["tpep_pickup_datetime", "PULocationID", "total_amount", "payment_type", "held_out"]
    if len(names.labels) < 2:
        only = F.lit(int(names.labels[0]) if names.labels else None).cast("bigint")
        return rows.select(*result, only.alias("predicted_payment_type"),
                           F.when(only.isNotNull(), 1.0).alias("probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{c}" for c in PAYMENT_FEATURES], outputCol="features"),
        DecisionTreeClassifier(maxDepth=6, seed=5),
        IndexToString(inputCol="prediction", outputCol="code", labels=names.labels)]).fit(names.transform(spread_rows(learned)))
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(rows).select(
        *result, F.col("code").cast("bigint").alias("predicted_payment_type"),
        F.array_max(vector_to_array("probability")).alias("probability"))


def classify_payment_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely payment types of yellow trips, also of those recorded without a valid one."""
    return classify_payment_type(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "payment_types"),
                                 model_path(spark, "payment_type", data_dir))
