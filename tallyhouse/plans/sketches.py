"""Sketch-based approximations of key and latency metrics that would need a full sort to compute exactly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE
from tallyhouse.functions.payments import business_date
from tallyhouse.sources.schemas import LEDGER_RECORD_SCHEMA, LOG_ENTRY_SCHEMA, REQUEST
from tallyhouse.sources.storage import validate_schema, new_work_dir

# Maximum number of frequent-items sketches (one per task) in the final merge.
MAX_SKETCHES = 10_000

# The ledger uses a blocked Bloom filter: all the bits for a key are in one 64-bit word. With these settings it
# takes 3.2 bytes per key, including word indexes, and has a false positive rate of about 1%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 5
EXTRA_BLOOM_WORDS = 1024


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate latency percentiles per phase and UTC date, plus a rollup per phase with a null ``log_date``.

    The relative rank error is at most about ``1 / accuracy``.
    """
    request_log = spark.read.schema(LOG_ENTRY_SCHEMA).parquet(
        f"{data_dir}/request_log.parquet"
    )
    durations = (
        request_log.where(F.col("duration_ms").isNotNull())
        .select(
            "request_id",
            "phase",
            business_date("logged_at", "UTC").alias("log_date"),
            "duration_ms",
        )
        .distinct()
    )
    estimates = durations.groupingSets(
        [["phase", "log_date"], ["phase"]], "phase", "log_date"
    ).agg(
        F.count("*").alias("timed_requests"),
        F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias(
            "percentiles"
        ),
    )
    return estimates.select(
        "phase",
        "log_date",
        "timed_requests",
        F.col("percentiles")[0].alias("median_ms"),
        F.col("percentiles")[1].alias("p95_ms"),
        F.col("percentiles")[2].alias("p99_ms"),
    )


def approx_distinct_payments(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct key counts per business date, for sizing the ledger.

    Builds one HyperLogLog sketch per day, with a standard error below 1%, and merges the sketches for longer windows.
    """
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")

    # Hash the keys first: the sketch ignores empty strings, which count as keys here.
    daily_sketches = (
        requests.where(F.col("idempotency_key").isNotNull())
        .groupBy(business_date("received_at", zone).alias("business_date"))
        .agg(
            F.count("*").alias("keyed_rows"),
            F.hll_sketch_agg(F.xxhash64("idempotency_key"), 14).alias("sketch"),
        )
    )

    # An unpartitioned window is safe because there is only one row per day.
    day_window = Window.orderBy("day")
    return daily_sketches.withColumn("day", F.unix_date("business_date")).select(
        "business_date",
        "keyed_rows",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(day_window.rangeBetween(-6, 0))
        ).alias("week_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(day_window)).alias(
            "total_keys"
        ),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find keys that account for at least ``share`` of the keyed rows, e.g. from thundering herds or constant keys.

    A frequent-items sketch returns at most ``2 / share`` candidates, with no false negatives. Only the candidates are
    then counted, so the long tail of keys is never shuffled.
    """
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")
    keyed_requests = requests.where(F.col("idempotency_key").isNotNull())
    keyed_requests = keyed_requests.select(
        "idempotency_key", F.xxhash64("idempotency_key").alias("key_hash")
    )

    frequent_items = keyed_requests.coalesce(MAX_SKETCHES).freqItems(
        ["key_hash"], share / 2
    )
    candidates = frequent_items.select(
        F.explode("key_hash_freqItems").alias("key_hash")
    )
    return (
        keyed_requests.join(F.broadcast(candidates), "key_hash", "left_semi")
        .groupBy("idempotency_key")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("keyed_rows", requests.agg(F.count("idempotency_key")).scalar())
        .where(F.col("estimated_rows") / F.col("keyed_rows") >= share)
    )


def _bloom_bit_mask() -> Column:
    """Return the bit mask that the row's idempotency key sets in its Bloom filter word."""
    mask = F.lit(0).cast("bigint")
    for seed in range(BITS_PER_KEY):
        position = F.pmod(F.hash(F.lit(seed), "idempotency_key"), F.lit(64))
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return mask


def build_ledger_bloom_filter(
    spark: SparkSession, ledger_path: str, screen_dir: str
) -> None:
    """Write a Bloom filter of the ledger's keys, as a table rather than one object because it grows with the ledger."""
    validate_schema(spark, ledger_path, LEDGER_RECORD_SCHEMA)
    ledger = spark.read.schema(LEDGER_RECORD_SCHEMA).parquet(ledger_path)
    word_count = F.lit(ledger.count() // KEYS_PER_WORD + EXTRA_BLOOM_WORDS).cast(
        "bigint"
    )
    (
        ledger.groupBy(F.pmod(F.xxhash64("idempotency_key"), word_count).alias("word"))
        .agg(F.bit_or(_bloom_bit_mask()).alias("bits"))
        .withColumn("word_count", word_count)
        .write.mode("overwrite")
        .parquet(f"{screen_dir}/words")
    )


def approx_ledger_screen(
    spark: SparkSession, data_dir: str, screen_dir: str | None = None
) -> DataFrame:
    """Check each incoming key against the ledger's Bloom filter, building one if ``screen_dir`` is not given.

    A key with ``maybe_seen`` false was definitely not in the ledger when the filter was built, and needs no lookup.
    """
    if screen_dir is None:
        screen_dir = new_work_dir(spark)
        build_ledger_bloom_filter(
            spark, f"{data_dir}/idempotency_record.parquet", screen_dir
        )
    bloom_filter = spark.read.schema(
        "word bigint, bits bigint, word_count bigint"
    ).parquet(f"{screen_dir}/words")
    requests = spark.read.schema(REQUEST).parquet(f"{data_dir}/payment_request.parquet")

    word_count = bloom_filter.agg(F.max("word_count")).first()[0] or EXTRA_BLOOM_WORDS
    all_bits_set = F.zeroifnull("bits").bitwiseAND(F.col("key_bits")) == F.col(
        "key_bits"
    )
    return (
        requests.where(F.col("idempotency_key").isNotNull())
        .groupBy("idempotency_key")
        .agg(F.count_distinct("request_id").alias("requests"))
        .withColumns(
            {
                "word": F.pmod(F.xxhash64("idempotency_key"), F.lit(word_count)),
                "key_bits": _bloom_bit_mask(),
            }
        )
        .join(bloom_filter, "word", "left")
        .select("idempotency_key", "requests", all_bits_set.alias("maybe_seen"))
    )
