"""Analyse thundering-herd load tests, in which concurrent clients send the same payment with one idempotency key.

Client-side data records the service's responses, and the order table records how many times the payer was charged.
Warm-up traffic is always separated out because it would skew the metrics of the ``herd`` phase.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import (
    BUSINESS_ZONE,
    FAILURE_RATE_LIMIT,
    SUCCESS_STATUS_RANGE,
    LOAD_TEST_MERCHANT,
    OUTCOME_STATUSES,
    P99_LIMIT_MS,
    TEST_MERCHANTS,
    WARMUP_MERCHANT,
)
from tallyhouse.functions.json_text import with_parsed_json
from tallyhouse.functions.payments import DEFAULT_SECRET
from tallyhouse.operators.ordered import exact_percentile, with_running_sums
from tallyhouse.plans.idempotency import ATTEMPT_COLUMNS
from tallyhouse.plans.intake import store_orders
from tallyhouse.plans.order_table import create_order_table, delete_merchant_orders
from tallyhouse.plans.validation import check_requests
from tallyhouse.sources.schemas import (
    LOG_ENTRY_SCHEMA,
    METRIC_LINE_SCHEMA,
    MONEY_TOTAL_TYPE,
    ORDER,
    REQUEST,
    STORED_ORDER_SCHEMA,
)
from tallyhouse.sources.storage import new_work_dir

# A request is logged on completion, so its order may have been written up to this many seconds earlier.
MAX_REQUEST_SECONDS = 120


def with_charge_verdict(audit: DataFrame) -> DataFrame:
    """Add ``duplicate_charges`` and ``verdict`` columns based on ``rows_written``, which is expected to be 1."""
    rows_written = F.col("rows_written")
    verdict = (
        F.when(rows_written == 0, "NO_ROWS")
        .when(rows_written == 1, "IDEMPOTENT")
        .otherwise("DUPLICATED")
    )
    return audit.withColumns(
        {
            "duplicate_charges": F.greatest(rows_written - 1, F.lit(0)),
            "verdict": verdict,
        }
    )


def load_test_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Ingest load test requests without and with idempotency, and write each mode's charge counts to ``audit``.

    Both modes use a working copy of the order table. Each deletes all existing test orders before ingestion and its
    warm-up orders afterwards. The ``other_orders`` count shows that no non-test orders were deleted.
    """
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    audit_path = f"{output_dir or work_dir}/audit"
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    is_test = F.col("merchant_id").isin(*TEST_MERCHANTS)
    test_requests = (
        check_requests(requests)
        .where(is_test & F.col("accepted"))
        .select("idempotency_key", *ATTEMPT_COLUMNS)
        .distinct()
        .persist()
    )
    test_merchants = spark.tvf.explode(F.lit(list(TEST_MERCHANTS))).toDF("merchant_id")
    request_counts = test_merchants.unionByName(test_requests, allowMissingColumns=True)
    request_counts = request_counts.groupBy("merchant_id").agg(
        F.count("request_id").alias("requests")
    )

    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    for intake_mode, ledger_path in [
        ("KEY_IGNORED", None),
        ("IDEMPOTENT", f"{work_dir}/ledger"),
    ]:
        delete_merchant_orders(spark, table_path, TEST_MERCHANTS)
        store_orders(test_requests, table_path, zone, ledger_path, DEFAULT_SECRET)
        delete_merchant_orders(spark, table_path, [WARMUP_MERCHANT])

        orders = spark.read.schema(STORED_ORDER_SCHEMA).parquet(table_path)
        charge_totals = (
            orders.where(is_test)
            .groupBy("merchant_id")
            .agg(
                F.count("*").alias("rows_written"),
                F.count_distinct("order_no").alias("distinct_orders"),
                F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("total_charged"),
                F.min("created_at").alias("first_insert"),
                F.max("created_at").alias("last_insert"),
            )
        )
        audit = (
            request_counts.join(charge_totals, "merchant_id", "left")
            .fillna(0, ["rows_written", "distinct_orders", "total_charged"])
            .transform(with_charge_verdict)
            .withColumn("other_orders", orders.agg(F.count_if(~is_test)).scalar())
        )
        audit.write.mode("overwrite").parquet(f"{audit_path}/intake_mode={intake_mode}")

    test_requests.unpersist()
    return spark.read.parquet(audit_path).select("intake_mode", *audit.columns)


def import_load_results(
    spark: SparkSession, results_dir: str, metrics_path: str
) -> None:
    """Import the load tool's output files, one ``raw-<run>.json`` per run, into a new table of metric lines."""
    raw_lines = spark.read.text(results_dir, pathGlobFilter="raw-*.json")
    metric_lines = raw_lines.select(
        F.monotonically_increasing_id().alias("sample_id"),
        F.regexp_extract("_metadata.file_name", r"raw-(.*)\.json", 1).alias("run_id"),
        F.col("value").alias("raw_line"),
    )
    metric_lines.write.parquet(metrics_path)


def load_test_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the load tool's raw JSON output per run and phase: outcomes, latency and pass/fail for ``herd``.

    The result is written to ``summary``. Malformed lines and duration points without a valid value or status are
    quarantined in ``set_aside``; lines for other metrics are ignored.
    """
    output_dir = output_dir or new_work_dir(spark)
    metric_lines = spark.read.schema(METRIC_LINE_SCHEMA).parquet(
        f"{data_dir}/load_metric.parquet"
    )

    json_schema = "type string, metric string, data struct<value variant, tags struct<phase string, status variant>>"
    value = F.col("json.data.value")
    status = F.col("json.data.tags.status")
    is_duration = (F.col("json.type") == "Point") & (
        F.col("json.metric") == "http_req_duration"
    )
    has_value = F.schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    has_status = (F.schema_of_variant(status) == "STRING") & status.cast(
        "string"
    ).rlike(r"\A[0-9]{1,3}\z")
    line_kind = (
        F.when(F.col("json").isNull(), "BROKEN_LINE")
        .when(is_duration & has_value & has_status, "REQUEST")
        .when(is_duration, "INCOMPLETE_POINT")
        .otherwise("OTHER")
    )
    is_request = F.col("kind") == "REQUEST"
    parsed_lines = (
        with_parsed_json(metric_lines, F.col("raw_line"), json_schema)
        # Drop OTHER lines with explode. A filter would be pushed down below the projection and parse the JSON again.
        .withColumn("kind", F.explode(F.array_remove(F.array(line_kind), "OTHER")))
        .select(
            "sample_id",
            "run_id",
            "kind",
            F.when(~is_request, F.col("raw_line")).alias("raw_line"),
            "json.data.tags.phase",
            F.when(is_request, status.try_cast("int")).alias("http_status"),
            F.when(is_request, value.try_cast("double")).alias("duration_ms"),
        )
        .persist()
    )
    invalid_lines = parsed_lines.where(~is_request).select(
        *METRIC_LINE_SCHEMA.names, F.col("kind").alias("problem")
    )
    invalid_lines.hint("rebalance").write.mode("overwrite").parquet(
        f"{output_dir}/set_aside"
    )

    http_status = F.col("http_status")
    outcome_conditions = {
        outcome.lower(): http_status == code
        for outcome, code in OUTCOME_STATUSES.items()
    }
    outcome_conditions["unexpected"] = ~http_status.isin(*OUTCOME_STATUSES.values())
    histogram = (
        parsed_lines.where(is_request)
        .groupBy("run_id", "phase", "duration_ms")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~http_status.between(*SUCCESS_STATUS_RANGE)).alias("failures"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ],
        )
    )
    within_limits = (F.col("failure_rate") < FAILURE_RATE_LIMIT) & (
        F.col("p99_ms") < P99_LIMIT_MS
    )
    summary = (
        with_running_sums(
            histogram, ["run_id", "phase"], ["duration_ms"], rank=F.col("requests")
        )
        .groupBy("run_id", "phase")
        .agg(
            *[F.sum(name).alias(name) for name in ["requests", *outcome_conditions]],
            (F.sum(F.col("duration_ms") * F.col("requests")) / F.sum("requests")).alias(
                "avg_ms"
            ),
            F.min("duration_ms").alias("min_ms"),
            exact_percentile("duration_ms", "rank", 0.5).alias("median_ms"),
            exact_percentile("duration_ms", "rank", 0.95).alias("p95_ms"),
            exact_percentile("duration_ms", "rank", 0.99).alias("p99_ms"),
            F.max("duration_ms").alias("max_ms"),
            (F.sum("failures") / F.sum("requests")).alias("failure_rate"),
        )
        .withColumn("passed", F.when(F.col("phase") == "herd", within_limits))
    )
    summary.write.mode("overwrite").parquet(f"{output_dir}/summary")
    parsed_lines.unpersist()
    return spark.read.schema(summary.schema).parquet(f"{output_dir}/summary")


def load_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's ``herd`` responses with the order table and report whether the payer was charged once.

    Orders have no run id, so each is attributed to every run whose time range contains it. To avoid a range join, the
    range boundaries are unioned with the orders and sorted by time. A run's totals are the difference between the
    running sums at its end and start.
    """
    request_log = spark.read.schema(LOG_ENTRY_SCHEMA).parquet(
        f"{data_dir}/request_log.parquet"
    )
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")

    runs = (
        request_log.where((F.col("phase") == "herd") & F.col("run_id").isNotNull())
        .select(
            "request_id",
            "run_id",
            "http_status",
            F.unix_micros("logged_at").alias("logged_us"),
        )
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("http_status") == OUTCOME_STATUSES["CREATED"]).alias(
                "created_responses"
            ),
            (F.min("logged_us") - MAX_REQUEST_SECONDS * 1_000_000).alias("start_us"),
            F.max("logged_us").alias("end_us"),
        )
    )
    # On equal timestamps the sort order is start (-1), orders (0), end (1), so both boundaries are inclusive.
    start = F.struct(F.col("start_us").alias("at_us"), F.lit(-1).alias("border"))
    end = F.struct(F.col("end_us").alias("at_us"), F.lit(1).alias("border"))
    boundaries = runs.select(
        "run_id", "requests", "created_responses", F.inline(F.array(start, end))
    )
    order_totals = (
        orders.where(F.col("merchant_id") == LOAD_TEST_MERCHANT)
        .groupBy(F.unix_micros("created_at").alias("at_us"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.col("amount").cast(MONEY_TOTAL_TYPE)).alias("charged"),
        )
        .withColumn("border", F.lit(0))
    )
    timeline = with_running_sums(
        boundaries.unionByName(order_totals, allowMissingColumns=True),
        [],
        ["at_us", "border", "run_id"],
        orders_so_far=F.zeroifnull("orders"),
        charged_so_far=F.zeroifnull("charged"),
    )
    return (
        timeline.where(F.col("border") != 0)
        .groupBy("run_id", "requests", "created_responses")
        .agg(
            F.sum(F.col("border") * F.col("orders_so_far")).alias("rows_written"),
            F.sum(F.col("border") * F.col("charged_so_far")).alias("total_charged"),
        )
        .transform(with_charge_verdict)
        .select(
            "run_id",
            "requests",
            "created_responses",
            "rows_written",
            "total_charged",
            "duplicate_charges",
            (F.col("rows_written") - F.col("created_responses")).alias(
                "unacknowledged"
            ),
            "verdict",
        )
    )


def load_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's ``herd`` metrics with the baseline (first) and previous runs to show performance changes."""
    request_log = spark.read.schema(LOG_ENTRY_SCHEMA).parquet(
        f"{data_dir}/request_log.parquet"
    )
    histogram = (
        request_log.where((F.col("phase") == "herd") & F.col("run_id").isNotNull())
        .distinct()
        .groupBy("run_id", "duration_ms")
        .agg(
            F.count("*").alias("requests"),
            F.count("duration_ms").alias("timed"),
            F.count_if(~F.col("http_status").between(*SUCCESS_STATUS_RANGE)).alias(
                "failures"
            ),
            F.min("logged_at").alias("started_at"),
        )
    )
    runs = (
        with_running_sums(histogram, ["run_id"], ["duration_ms"], rank=F.col("timed"))
        .groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("requests").alias("requests"),
            (F.sum("failures") / F.sum("requests")).alias("failure_rate"),
            exact_percentile("duration_ms", "rank", 0.5).alias("median_ms"),
            exact_percentile("duration_ms", "rank", 0.99).alias("p99_ms"),
        )
    )

    # An unpartitioned window is safe here: the aggregation leaves one row per run, regardless of run size.
    run_window = Window.orderBy("started_at", "run_id")
    return runs.select(
        "run_id",
        F.lag("run_id").over(run_window).alias("previous_run_id"),
        "requests",
        "failure_rate",
        "median_ms",
        "p99_ms",
        F.try_divide("p99_ms", F.first("p99_ms").over(run_window)).alias(
            "p99_vs_baseline"
        ),
        F.try_divide("p99_ms", F.lag("p99_ms").over(run_window)).alias(
            "p99_vs_previous"
        ),
        (F.col("failure_rate") - F.lag("failure_rate").over(run_window)).alias(
            "failure_rate_change"
        ),
    )
