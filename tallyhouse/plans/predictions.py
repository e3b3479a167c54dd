"""Models trained on historical orders to predict payment failures, unconfirmed payments and order volume.

Each job uses a time-based split to mirror production use: it trains on data before a cutoff and is evaluated on the
data that follows. Orders from the load-test merchants are excluded.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE, FINAL_STATUSES, TEST_MERCHANTS
from tallyhouse.functions.payments import SECONDS_PER_DAY, business_date
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.sources.schemas import ORDER, STATEMENT_LINE_SCHEMA
from tallyhouse.sources.storage import ensure_checkpoint_dir, new_work_dir

REGRESSION_FEATURES = ["day_part", "log_amount"]

# These features have unbounded cardinality, so each gets a lookup table of odds factors. They are fitted in this order.
CATEGORICAL_FEATURES = ["currency", "merchant_id"]

# Smoothing strength: at this many expected positives, a category's own data and the baseline model have equal weight.
CATEGORY_PRIOR = 2.0


def with_risk_features(orders: DataFrame, zone: str) -> DataFrame:
    """Add the regression features, both known at order creation: three-hour local time bucket and rounded log amount."""
    local_seconds = F.pmod(
        F.unix_seconds(F.from_utc_timestamp("created_at", zone)), F.lit(SECONDS_PER_DAY)
    )
    day_part = F.floor(local_seconds / (3 * 3600))
    return orders.withColumns(
        {"day_part": day_part, "log_amount": F.round(F.log1p("amount"), 1)}
    )


def apply_odds_factor(orders: DataFrame, factors: DataFrame, feature: str) -> DataFrame:
    """Adjust the ``expected`` probability by the odds factor of each order's category. Unseen categories use 1.0."""
    adjusted = F.col("expected") * F.coalesce("odds_factor", F.lit(1.0))
    joined = salted_join(orders, factors, [feature], "left")
    return joined.withColumn(
        "expected", adjusted / (adjusted + (1 - F.col("expected")))
    ).drop("odds_factor")


def train_risk_model(history: DataFrame, model_dir: str) -> None:
    """Train and save a model that predicts the probability of the boolean ``outcome`` from orders with risk features.

    A logistic regression is fitted on time of day and amount. An odds factor is then fitted for each currency, and
    next for each merchant, by comparing observed outcomes with the predictions of the preceding stages.
    """
    spark = history.sparkSession
    ensure_checkpoint_dir(spark)

    # Add one synthetic row per class so the fit is defined even if the training data is empty or has a single class.
    synthetic_rows = spark.range(2).select(
        F.lit(0).alias("day_part"),
        F.lit(0.0).alias("log_amount"),
        F.col("id").cast("double").alias("label"),
    )

    # Aggregate orders with identical features into weighted rows so the regression never iterates over raw orders.
    weighted_rows = (
        history.select(
            *REGRESSION_FEATURES, F.col("outcome").cast("double").alias("label")
        )
        .unionByName(synthetic_rows)
        .groupBy(*REGRESSION_FEATURES, "label")
        .agg(F.count("*").alias("weight"))
        .checkpoint()
    )
    stages = [
        OneHotEncoder(
            inputCol="day_part",
            outputCol="day_part_flags",
            handleInvalid="keep",
            dropLast=False,
        ),
        VectorAssembler(
            inputCols=["day_part_flags", "log_amount"], outputCol="features"
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.001, probabilityCol="chances"
        ),
    ]
    Pipeline(stages=stages).fit(weighted_rows).write().overwrite().save(
        f"{model_dir}/regression"
    )

    # Reload the model: a freshly fitted one references the session in its training summary and may not serialize.
    model = PipelineModel.load(f"{model_dir}/regression")

    # The factor is the ratio of observed to expected odds, smoothed with pseudo-counts at the expected rate. This
    # avoids overfitting to merchants with few orders.
    positives = F.count_if("outcome")
    expected_positives = F.sum("expected")
    negatives = F.count_if(~F.col("outcome"))
    expected_negatives = F.sum(1 - F.col("expected"))
    positive_ratio = (positives + CATEGORY_PRIOR) / (
        expected_positives + CATEGORY_PRIOR
    )
    prior_negatives = CATEGORY_PRIOR * expected_negatives / expected_positives
    negative_ratio = (negatives + prior_negatives) / (
        expected_negatives + prior_negatives
    )
    predictions = model.transform(history).select(
        *history.columns, vector_to_array("chances")[1].alias("expected")
    )
    for feature in CATEGORICAL_FEATURES:
        factors = predictions.groupBy(feature).agg(
            (positive_ratio / negative_ratio).alias("odds_factor")
        )
        factors.write.mode("overwrite").parquet(f"{model_dir}/{feature}")
        predictions = apply_odds_factor(
            predictions, spark.read.parquet(f"{model_dir}/{feature}"), feature
        )


def score_orders(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``probability`` column predicted by a saved model. The orders must already have the risk features."""
    scored = PipelineModel.load(f"{model_dir}/regression").transform(orders)
    scored = scored.select(
        *orders.columns, vector_to_array("chances")[1].alias("expected")
    )
    for feature in CATEGORICAL_FEATURES:
        scored = apply_odds_factor(
            scored, orders.sparkSession.read.parquet(f"{model_dir}/{feature}"), feature
        )
    return scored.select(*orders.columns, F.col("expected").alias("probability"))


def score_new_orders(
    spark: SparkSession, orders_path: str, model_dir: str, zone: str
) -> DataFrame:
    """Score any table of orders with the ``model`` saved by either of the two risk jobs."""
    orders = spark.read.schema(ORDER).parquet(orders_path)
    features = with_risk_features(orders, zone).select(
        "id", "order_no", *CATEGORICAL_FEATURES, *REGRESSION_FEATURES
    )
    return score_orders(features, model_dir).select(
        "id", "order_no", "merchant_id", "probability"
    )


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Return one row of calibration and ROC AUC metrics, comparing ``probability`` with the known ``outcome``.

    Probabilities are binned to four decimal places, which limits the unpartitioned window to 10,001 rows.
    """
    score_bins = (
        scores.where(F.col("outcome").isNotNull())
        .groupBy(F.round("probability", 4).alias("step"))
        .agg(
            F.count_if("outcome").alias("bad"),
            F.count_if(~F.col("outcome")).alias("good"),
            F.sum("probability").alias("predicted_bad"),
        )
        .withColumn(
            "good_below", F.sum("good").over(Window.orderBy("step")) - F.col("good") / 2
        )
    )
    order_count = F.sum("bad") + F.sum("good")
    concordant_pairs = F.sum(F.col("bad") * F.col("good_below"))
    return score_bins.agg(
        F.zeroifnull(order_count).alias("orders"),
        (F.sum("bad") / order_count).alias("actual_share"),
        (F.sum("predicted_bad") / order_count).alias("mean_probability"),
        F.try_divide(
            concordant_pairs, F.sum("bad").cast("double") * F.sum("good")
        ).alias("area_under_roc"),
    )


def backtest_risk_model(
    orders: DataFrame, cutoff: date, zone: str, output_dir: str
) -> DataFrame:
    """Train on labelled orders before the cutoff, and score all orders on or after it with the saved model.

    Writes ``model``, ``scores`` and ``quality``, and returns the scores.
    """
    is_train = business_date("created_at", zone) < cutoff
    orders = with_risk_features(orders, zone).select(
        "id", "created_at", *CATEGORICAL_FEATURES, *REGRESSION_FEATURES, "outcome"
    )

    train_risk_model(
        orders.where(is_train & F.col("outcome").isNotNull()), f"{output_dir}/model"
    )
    scored = score_orders(orders.where(~is_train), f"{output_dir}/model").select(
        "id", "probability", "outcome"
    )
    scored.write.mode("overwrite").parquet(f"{output_dir}/scores")

    scores = orders.sparkSession.read.schema(scored.schema).parquet(
        f"{output_dir}/scores"
    )
    evaluate_predictions(scores).write.mode("overwrite").json(f"{output_dir}/quality")
    return scores


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 3, 22),
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Train on orders with a final status and predict the failure probability of each order on or after the cutoff."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")

    is_failed = F.when(
        F.col("status").isin(FINAL_STATUSES), F.col("status") == "FAILED"
    )
    labelled = orders.where(~F.col("merchant_id").isin(*TEST_MERCHANTS)).withColumn(
        "outcome", is_failed
    )
    scores = backtest_risk_model(
        labelled, cutoff, zone, output_dir or new_work_dir(spark)
    )
    return scores.withColumnsRenamed(
        {"probability": "failure_probability", "outcome": "failed"}
    )


def discrepancy_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 3, 22),
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Predict the risk that each successful order on or after the cutoff is not confirmed by the channel.

    An order is confirmed by a successful statement line with the same channel reference, amount and currency.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )

    join_keys = ["channel_ref", "amount", "currency"]
    is_successful = F.col("status") == "SUCCESS"
    confirmations = (
        lines.where(is_successful)
        .select(*join_keys)
        .distinct()
        .withColumn("outcome", F.lit(False))
    )
    successful_orders = (
        orders.where(is_successful & F.col("channel_ref").isNotNull())
        .where(~F.col("merchant_id").isin(*TEST_MERCHANTS))
        .select("id", "merchant_id", "created_at", *join_keys)
    )
    labelled = salted_join(successful_orders, confirmations, join_keys, "left").fillna(
        {"outcome": True}
    )
    labelled = labelled.drop("channel_ref").persist()

    scores = backtest_risk_model(
        labelled, cutoff, zone, output_dir or new_work_dir(spark)
    )
    labelled.unpersist()
    return scores.withColumnsRenamed({"probability": "risk", "outcome": "unconfirmed"})


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2024, 3, 25),
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Forecast a week of daily order counts per currency, as a baseline for detecting missing or duplicate ingestion.

    The total is a linear trend multiplied by a weekday seasonality factor. It is split across currencies by historical
    share, which is more stable for low-volume currencies than separate models. Writes ``forecast`` and its ``error``.
    """
    output_dir = output_dir or new_work_dir(spark)
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    counts = (
        orders.where(~F.col("merchant_id").isin(*TEST_MERCHANTS))
        .groupBy("currency", business_date("created_at", zone).alias("business_date"))
        .agg(F.count("*").alias("actual_orders"))
        .persist()
    )
    is_past = F.col("business_date") < first_day
    history = counts.where(is_past)

    # The windows below see one row per date or currency. Past days without orders are zero-filled; future days are null.
    global_window = Window.partitionBy()
    last_day = F.lit(first_day + timedelta(days=6))
    calendar = history.agg(
        F.explode(F.sequence(F.min("business_date"), last_day)).alias("business_date")
    )
    totals = history.groupBy("business_date").agg(F.sum("actual_orders").alias("total"))
    weekday_mean = F.avg("total").over(Window.partitionBy(F.weekday("business_date")))
    day = F.datediff("business_date", F.lit(first_day))
    level = F.try_divide("total", "weekday_factor")
    trend = (
        F.regr_intercept(level, day).over(global_window)
        + F.regr_slope(level, day).over(global_window) * day
    )
    forecast_totals = (
        calendar.join(totals, "business_date", "left")
        .withColumn("total", F.when(is_past, F.zeroifnull("total")))
        .withColumn(
            "weekday_factor",
            F.coalesce(weekday_mean / F.avg("total").over(global_window), F.lit(1.0)),
        )
        .withColumn(
            "trend",
            F.greatest(
                F.coalesce(trend, F.avg("total").over(global_window)), F.lit(0.0)
            ),
        )
        .where(~is_past)
        .agg(
            F.collect_list(
                F.struct(
                    "business_date",
                    (F.col("trend") * F.col("weekday_factor")).alias("total"),
                )
            )
        )
    )

    forecast = (
        history.groupBy("currency")
        .agg(F.sum("actual_orders").alias("past_orders"))
        .withColumn(
            "share", F.col("past_orders") / F.sum("past_orders").over(global_window)
        )
        .withColumn("week", forecast_totals.scalar())
        .select("currency", "share", F.inline("week"))
        .select(
            "currency",
            "business_date",
            (F.col("share") * F.col("total")).alias("forecast_orders"),
        )
        .join(counts, ["currency", "business_date"], "left")
        .fillna({"actual_orders": 0})
    )
    forecast.write.mode("overwrite").parquet(f"{output_dir}/forecast")
    counts.unpersist()

    saved = spark.read.schema(forecast.schema).parquet(f"{output_dir}/forecast")
    abs_error = F.sum(F.abs(F.col("forecast_orders") - F.col("actual_orders")))
    error = saved.agg(
        abs_error.alias("absolute"),
        F.try_divide(abs_error, F.sum("actual_orders")).alias("relative"),
    )
    error.write.mode("overwrite").json(f"{output_dir}/error")
    return saved
