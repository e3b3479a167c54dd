"""Fallback matching for statement lines and orders that cannot be joined on their channel ref.

Prices repeat, so a single amount and day can account for a large share of the order table. To avoid a cross join within
such a group, each job derives a blocking key that joins only plausible candidates.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE, MAX_LENGTHS
from tallyhouse.functions.payments import business_date
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.operators.screens import prefilter_by_keys
from tallyhouse.sources.schemas import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    ORDER,
    STATEMENT_LINE_SCHEMA,
    STATUS_EVENT_SCHEMA,
)
from tallyhouse.sources.storage import (
    validate_schema,
    ensure_checkpoint_dir,
    new_work_dir,
)

# A longer normalised ref is more than one edit away from any ref that the order table can hold.
MAX_NORMALISED_REF_LENGTH = MAX_LENGTHS["channel_ref"] + 1

# Number of salt buckets for the lines, and for the orders, that share a normalised ref and day.
REF_SALT_BUCKETS = 256

# Netted batches are exploded into orders in chunks of this size, to spread a very long batch across tasks.
BATCH_CHUNK_SIZE = 10_000

# Maximum number of consecutive unsettled orders in a zone. Batches are allocated per zone, by their start position.
ZONE_PLACES = 32_768

# A segment of consecutive unsettled orders is packed into arrays and searched within tasks if it has at least
# MIN_PACKED_PLACES orders. The cost model treats one row as roughly LOOKUPS_PER_ROW in-memory lookups.
MIN_PACKED_PLACES = 32
LOOKUPS_PER_ROW = 256

# Tasks represent amounts as scaled integers. A zone whose total is below MAX_PACKED_AMOUNT cannot overflow a long.
AMOUNT_SCALE_FACTOR = 10_000
MAX_PACKED_AMOUNT = 10**14

# Approximate limits on the line amounts per search of a zone, and on the lookups held in memory at once.
AMOUNTS_PER_SEARCH = 4_096
LOOKUPS_AT_ONCE = 1 << 19

# Lines with the same payout key are interchangeable. A candidate group holds a payout's batches for one day gap, batch
# type (single order or netted) and zone.
POOL_KEY = ["currency", "business_date"]
PAYOUT_KEY = ["line_amount", "currency", "statement_date"]
CANDIDATE_KEY = [*PAYOUT_KEY, "day_gap", "is_single", "zone"]

# Join key made of the line attributes predicted from an order, the order's business date and the ref blocking key.
PREDICTION_KEY = ["line_amount", "line_currency", "line_status", "day", "ref_clue"]


def union_orders_and_lines(orders: DataFrame, lines: DataFrame, zone: str) -> DataFrame:
    """Union orders and statement lines, adding ``is_order``, ``row_id``, the business ``day`` and ``unmatched``.

    A row is unmatched if its ref is null or does not appear on the other side on any date.
    """
    shared_columns = ["channel_ref", "amount", "currency", "status"]
    order_rows = orders.select(
        *shared_columns,
        F.lit(True).alias("is_order"),
        F.col("id").alias("row_id"),
        business_date("created_at", zone).alias("day"),
        "created_at",
        "merchant_id",
    )
    line_rows = lines.select(
        *shared_columns,
        F.lit(False).alias("is_order"),
        F.col("line_id").alias("row_id"),
        F.col("statement_date").alias("day"),
    )
    rows = order_rows.unionByName(line_rows, allowMissingColumns=True)

    refs = rows.groupBy("channel_ref").agg(
        (F.min("is_order") == F.max("is_order")).alias("unmatched")
    )
    flagged = salted_join(rows, refs.where(F.col("unmatched")), ["channel_ref"], "left")
    return flagged.withColumn(
        "unmatched", F.coalesce("unmatched", F.col("channel_ref").isNull())
    )


def _normalised_ref() -> Column:
    """Return ``channel_ref`` trimmed, with ASCII letters converted to upper case."""
    return F.translate(
        F.trim("channel_ref"), string.ascii_lowercase, string.ascii_uppercase
    )


def _deletion_variants(ref: Column) -> Column:
    """Return the variants of a ref with at most one character deleted. Refs one edit apart share a variant."""
    positions = F.sequence(F.lit(1), F.length(ref) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda position: F.overlay(ref, F.lit(""), position, F.lit(1))
        )
    )


def mistyped_ref_matches(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Suggest orders for lines whose ref differs by case, padding or one substituted, missing or extra character.

    Amount and currency must be equal, and the dates may differ by one day.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    return pair_mistyped_refs(union_orders_and_lines(orders, lines, zone))


def pair_mistyped_refs(rows: DataFrame) -> DataFrame:
    """Return all pairs of an unmatched line and an unmatched order that meet the ``mistyped_ref_matches`` criteria."""
    ensure_checkpoint_dir(rows.sparkSession)
    unmatched = (
        rows.withColumn("spelling", F.when(F.col("unmatched"), _normalised_ref()))
        .where(F.length("spelling") <= MAX_NORMALISED_REF_LENGTH)
        .select(
            F.struct("spelling", "amount", "currency", "day").alias("kind"),
            "is_order",
            "row_id",
            "channel_ref",
        )
        .withColumn("piece", F.pmod(F.hash("row_id"), F.lit(REF_SALT_BUCKETS)))
        .checkpoint()
    )

    # Rows with the same ``kind`` have the same matches, so match groups instead of rows, blocking on deletion variants.
    groups = (
        unmatched.groupBy("kind", "is_order")
        .agg(F.collect_set("piece").alias("pieces"))
        .withColumn("remainder", F.explode(_deletion_variants(F.col("kind.spelling"))))
    )
    order_groups = groups.where(F.col("is_order")).select(
        F.xxhash64("remainder", "kind.amount", "kind.currency", "kind.day").alias(
            "signature"
        ),
        F.col("kind").alias("order_kind"),
        F.col("pieces").alias("order_pieces"),
    )
    line_groups = (
        groups.where(~F.col("is_order"))
        .withColumn(
            "order_day",
            F.explode(F.array(*[F.date_add("kind.day", days) for days in (-1, 0, 1)])),
        )
        .select(
            F.xxhash64("remainder", "kind.amount", "kind.currency", "order_day").alias(
                "signature"
            ),
            F.col("kind").alias("line_kind"),
            F.col("pieces").alias("line_pieces"),
        )
    )

    # Pair the salt buckets of matching line and order groups, to spread a skewed group across tasks.
    bucket_pairs = (
        line_groups.join(order_groups, "signature")
        .withColumn(
            "edit_distance", F.levenshtein("line_kind.spelling", "order_kind.spelling")
        )
        .withColumn("day_gap", F.datediff("line_kind.day", "order_kind.day"))
        .where((F.col("edit_distance") <= 1) & (F.abs("day_gap") <= 1))
        .where(F.col("line_kind.amount") == F.col("order_kind.amount"))
        .where(F.col("line_kind.currency") == F.col("order_kind.currency"))
        .withColumn("line_piece", F.explode("line_pieces"))
        .withColumn("order_piece", F.explode("order_pieces"))
        .select(
            "line_kind",
            "line_piece",
            "order_kind",
            "order_piece",
            "edit_distance",
            "day_gap",
        )
        .distinct()
        .checkpoint()
    )
    unmatched_lines = unmatched.where(~F.col("is_order")).select(
        "kind", "piece", "row_id", "channel_ref"
    )
    unmatched_lines = unmatched_lines.toDF(
        "line_kind", "line_piece", "line_id", "line_ref"
    )
    unmatched_orders = unmatched.where(F.col("is_order")).select(
        "kind", "piece", "row_id", "channel_ref"
    )
    unmatched_orders = unmatched_orders.toDF(
        "order_kind", "order_piece", "order_id", "order_ref"
    )
    return (
        bucket_pairs.join(unmatched_lines, ["line_kind", "line_piece"])
        .join(
            bucket_pairs.join(unmatched_orders, ["order_kind", "order_piece"]),
            bucket_pairs.columns,
        )
        .select(
            "line_id", "order_id", "line_ref", "order_ref", "edit_distance", "day_gap"
        )
    )


def amount_based_matching(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE, max_day_gap: int = 3
) -> DataFrame:
    """Pair successful lines that have no usable ref with unsettled orders of the same amount, nearest day first."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    return pair_equal_amounts(union_orders_and_lines(orders, lines, zone), max_day_gap)


def pair_equal_amounts(rows: DataFrame, max_day_gap: int = 3) -> DataFrame:
    """Pair unmatched successful lines and orders one-to-one by amount, with orders up to ``max_day_gap`` days earlier.

    Each amount, currency and day has a FIFO queue of orders and one of lines. Round ``n`` pairs the head of an order
    queue with the head of the line queue ``n`` days later. All rounds are computed from the queue lengths alone, and
    the rows are then joined once, on queue position.
    """
    queue_key = ["amount", "currency", "day"]
    is_order = F.col("is_order")
    unmatched = rows.where(F.col("unmatched") & (F.col("status") == "SUCCESS")).select(
        "amount",
        "currency",
        F.unix_date("day").alias("day"),
        "is_order",
        "created_at",
        "row_id",
    )
    queued = with_running_sums(
        unmatched, [*queue_key, "is_order"], ["created_at", "row_id"], place=F.lit(1)
    )

    queues = queued.groupBy(*queue_key).agg(
        F.count_if(is_order).alias("orders"),
        F.count_if(~is_order).alias("lines"),
        F.lit(0).alias("orders_taken"),
        F.lit(0).alias("lines_taken"),
    )
    day_window = Window.partitionBy("amount", "currency").orderBy("day")
    gaps = range(max_day_gap + 1)
    for gap in gaps:
        line_window = day_window.rangeBetween(gap, gap)
        order_window = day_window.rangeBetween(-gap, -gap)
        remaining_lines = F.zeroifnull(
            F.max(F.col("lines") - F.col("lines_taken")).over(line_window)
        )
        current_round = F.struct(
            F.lit(gap).alias("day_gap"),
            F.col("orders_taken").alias("orders_before"),
            F.max("lines_taken").over(line_window).alias("lines_before"),
            F.least(F.col("orders") - F.col("orders_taken"), remaining_lines).alias(
                "pairs"
            ),
        )
        pair_count = F.col(f"round_{gap}.pairs")
        queues = queues.withColumn(f"round_{gap}", current_round).withColumns(
            {
                "orders_taken": F.col("orders_taken") + pair_count,
                "lines_taken": F.col("lines_taken")
                + F.zeroifnull(F.max(pair_count).over(order_window)),
            }
        )
    rounds = queues.select(
        *queue_key, F.inline(F.array(*[f"round_{gap}" for gap in gaps]))
    ).where(F.col("pairs") > 0)

    position_in_round = F.col("place") - F.col("orders_before")
    paired_orders = (
        salted_join(
            queued.where(is_order).select(*queue_key, "place", "row_id"),
            rounds,
            queue_key,
        )
        .where(position_in_round.between(1, F.col("pairs")))
        .select(
            "amount",
            "currency",
            (F.col("day") + F.col("day_gap")).alias("day"),
            (F.col("lines_before") + position_in_round).alias("place"),
            F.col("row_id").alias("order_id"),
            F.date_from_unix_date("day").alias("business_date"),
            "day_gap",
        )
    )
    return paired_orders.join(queued.where(~is_order), [*queue_key, "place"]).select(
        F.col("row_id").alias("line_id"),
        "order_id",
        "business_date",
        "amount",
        "currency",
        "day_gap",
    )


def netted_line_matching(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE, max_day_gap: int = 1
) -> DataFrame:
    """Find the orders settled by each netted line, which has no ref. Return one row per line and order.

    The channel nets a batch of consecutive successful orders of one merchant, currency and business day into a line
    dated up to ``max_day_gap`` days later. A line matches any run of such orders, of any length, that contains no
    settled order and sums exactly to the line amount. Non-contiguous subsets are ignored: given enough unsettled
    orders, some subset sums to any amount by chance.

    ``candidate_sets`` is the number of batches that were available to the line. The nearest day is preferred, then the
    fewest orders. A line matched by a single order is not treated as netted, and no order is suggested twice.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    return explain_netted_lines(
        union_orders_and_lines(orders, lines, zone), max_day_gap
    )


def explain_netted_lines(rows: DataFrame, max_day_gap: int = 1) -> DataFrame:
    """Iteratively allocate batches of unsettled orders to lines without a ref, until no line has a batch available.

    In each round, lines claim capacity in the zones that hold their best batches, and a single pass per zone allocates
    disjoint batches to all of its claims. A line is retried only if its zone had no batch left for it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ledger_key = ["merchant_id", "currency", "business_date"]
    successful = rows.where(F.col("status") == "SUCCESS")
    orders = (
        successful.where(F.col("is_order"))
        .withColumnsRenamed(
            {"day": "business_date", "row_id": "order_id", "amount": "order_amount"}
        )
        .select(*ledger_key, "created_at", "order_id", "order_amount", "unmatched")
    )
    amount = F.col("order_amount").cast(MONEY_TOTAL_TYPE)
    unsettled = (
        with_running_sums(
            orders,
            [],
            [*ledger_key, "created_at", "order_id"],
            place=F.lit(1),
            money_through=amount,
        )
        .where(F.col("unmatched"))
        .select(*ledger_key, "place", "money_through", "order_id", "order_amount")
        .checkpoint()
    )
    pending = successful.where(~F.col("is_order") & F.col("channel_ref").isNull())
    pending = (
        pending.select("row_id", "amount", "currency", "day")
        .toDF("line_id", *PAYOUT_KEY)
        .checkpoint()
    )

    round_results = []
    while not round_results or not pending.isEmpty():
        candidates, batches, zones = _find_offers(unsettled, pending, max_day_gap)
        if round_results and candidates.isEmpty():
            break
        claims = _place_claims(
            candidates, pending, attempt=len(round_results)
        ).checkpoint()
        ranked_lines = with_running_sums(
            pending, PAYOUT_KEY, ["line_id"], turn=F.lit(1)
        ).drop("last_turn")
        runs = _sweep_zones(claims, batches, zones)
        chunk_end = F.least(F.col("part_start") + BATCH_CHUNK_SIZE - 1, "last_place")
        allocated = (
            with_running_sums(
                runs,
                PAYOUT_KEY,
                ["day_gap", "order_count", "first_place"],
                turn=F.lit(1),
            )
            .join(ranked_lines, [*PAYOUT_KEY, "turn"])
            .withColumn(
                "part_start",
                F.explode(
                    F.sequence("first_place", "last_place", F.lit(BATCH_CHUNK_SIZE))
                ),
            )
            .repartition("line_id", "part_start")
            .withColumn("place", F.explode(F.sequence("part_start", chunk_end)))
            .select(
                "line_id",
                *PAYOUT_KEY,
                "day_gap",
                "order_count",
                "candidate_sets",
                "place",
            )
            .checkpoint()
        )
        round_results.append(allocated.join(unsettled, ["place", "currency"]))

        # A payout cannot match more lines than it has candidate batches, so the excess lines are not retried.
        eligible = salted_join(
            ranked_lines,
            claims.select(*PAYOUT_KEY, "candidate_sets").distinct(),
            PAYOUT_KEY,
            sample_from=pending,
        )
        eligible = eligible.where(F.col("turn") <= F.col("candidate_sets")).select(
            "line_id", *PAYOUT_KEY
        )
        pending = eligible.join(
            allocated.select("line_id").distinct(), "line_id", "left_anti"
        ).checkpoint()
        unsettled = unsettled.join(allocated, "place", "left_anti").checkpoint()

    return (
        reduce(DataFrame.unionByName, round_results)
        .where(F.col("order_count") > 1)
        .select(
            "line_id",
            "order_id",
            *ledger_key,
            "day_gap",
            "line_amount",
            "order_amount",
            "order_count",
            "candidate_sets",
        )
    )


def _find_offers(
    unsettled: DataFrame, lines: DataFrame, max_day_gap: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate groups for the lines, plus the enumerated batches and packed zones that they aggregate.

    A batch is a run of consecutive unsettled orders of one merchant, currency and business day that sums to a line
    amount. For each group, ``sets`` is the number of batches and ``fewest`` is the order count of the shortest. Two
    batches overlap if their starting running sums round down to the same multiple of the amount, so the number of
    distinct multiples is the group's capacity, ``room``.

    In a long segment of equal prices, every order starts a batch for every line. Each zone of such a segment is
    therefore packed into one row of running ``sums``, and the batches within it are only counted, never shuffled.
    """
    payouts = (
        lines.select(*PAYOUT_KEY)
        .distinct()
        .withColumn("day_gap", F.explode(F.sequence(F.lit(0), F.lit(max_day_gap))))
        .withColumn("business_date", F.date_sub("statement_date", "day_gap"))
    )
    amounts = (
        payouts.where(F.col("line_amount") > 0)
        .select(*POOL_KEY, "line_amount")
        .distinct()
    )
    starts = _find_batch_starts(unsettled, amounts)

    single_orders = unsettled.withColumnRenamed("order_amount", "line_amount")
    batches = salted_join(
        _list_candidate_runs(starts, amounts),
        payouts,
        [*POOL_KEY, "line_amount"],
        sample_from=single_orders,
    )
    batches = batches.checkpoint()
    multiple = F.col("money_before") - F.col("money_before") % F.col("line_amount")
    batch_stats = batches.groupBy(*CANDIDATE_KEY).agg(
        F.count("*").alias("sets"),
        F.count_distinct(multiple).alias("room"),
        F.min("order_count").alias("fewest"),
    )

    zones = (
        starts.where(F.col("packed"))
        .groupBy(*POOL_KEY, "zone")
        .agg(
            F.sort_array(
                F.collect_list(
                    _to_scaled_units(
                        F.col("money_through") - F.col("zone_money_before")
                    )
                )
            ).alias("sums")
        )
        .withColumn("sums", F.array_prepend("sums", F.lit(0).cast("long")))
    )
    candidates = (
        batch_stats.unionByName(_count_packed_runs(zones, payouts, starts))
        .groupBy(*CANDIDATE_KEY)
        .agg(
            F.sum("sets").alias("sets"),
            F.sum("room").alias("room"),
            F.min("fewest").alias("fewest"),
        )
        .checkpoint()
    )
    return candidates, batches, zones


def _find_batch_starts(unsettled: DataFrame, amounts: DataFrame) -> DataFrame:
    """Annotate each order with its segment's end, its ``zone`` and whether that zone is ``packed``.

    ``count`` is the number of line amounts for the order's currency and day. Orders with none are dropped.
    """
    segment_key = ["merchant_id", *POOL_KEY, "places_skipped"]
    position = F.col("place")
    ranked = with_running_sums(unsettled, [], ["place"], rank=F.lit(1))
    ranked = ranked.withColumn("places_skipped", position - F.col("rank")).checkpoint()
    segments = ranked.groupBy(*segment_key).agg(
        F.min("place").alias("start_place"),
        F.max("place").alias("end_place"),
        F.max("money_through").alias("end_money"),
    )
    segments = salted_join(
        segments, amounts.groupBy(*POOL_KEY).count(), POOL_KEY, sample_from=ranked
    )

    length = F.col("end_place") - F.col("start_place") + 1
    zone_window = Window.partitionBy("zone")
    should_pack = (length >= MIN_PACKED_PLACES) & (
        length * LOOKUPS_PER_ROW >= F.col("count")
    )
    fits_in_long = (
        F.col("zone_money_through") - F.col("zone_money_before") < MAX_PACKED_AMOUNT
    )
    return (
        salted_join(ranked, segments, segment_key)
        .select(
            *POOL_KEY,
            "count",
            "end_place",
            "end_money",
            "money_through",
            position.alias("first_place"),
            (F.col("money_through") - F.col("order_amount")).alias("money_before"),
            (position - (position - F.col("start_place")) % ZONE_PLACES).alias("zone"),
            should_pack.alias("packed"),
        )
        .withColumn("zone_money_before", F.min("money_before").over(zone_window))
        .withColumn("zone_money_through", F.max("money_through").over(zone_window))
        .withColumn("packed", F.col("packed") & fits_in_long)
        .checkpoint()
    )


def _list_candidate_runs(starts: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return one row per run that may match a line, excluding runs that lie entirely within a packed zone.

    Each starting order uses the cheaper of two strategies that yield the same batches: enumerate every later order in
    its segment as the end, or look up the end by running sum for each line amount of its day.
    """
    ends = starts.select(F.col("first_place").alias("last_place"), "money_through")
    first_end = F.when(F.col("packed"), F.col("zone") + ZONE_PLACES).otherwise(
        F.col("first_place")
    )
    should_enumerate = F.col("end_place") - first_end < F.col("count")
    starts = starts.where(first_end <= F.col("end_place")).drop("money_through")

    runs_by_position = (
        starts.where(should_enumerate)
        .repartition("first_place")
        .withColumn("last_place", F.explode(F.sequence(first_end, "end_place")))
        .join(ends, "last_place")
    )
    runs_by_sum = (
        salted_join(starts.where(~should_enumerate), amounts, POOL_KEY)
        .withColumn("money_through", F.col("money_before") + F.col("line_amount"))
        .where(F.col("money_through") <= F.col("end_money"))
        .where(
            ~F.col("packed") | (F.col("money_through") > F.col("zone_money_through"))
        )
        .join(ends, "money_through")
    )
    order_count = F.col("last_place") - F.col("first_place") + 1
    return runs_by_position.unionByName(runs_by_sum.drop("line_amount")).select(
        *POOL_KEY,
        "zone",
        "first_place",
        order_count.alias("order_count"),
        (order_count == 1).alias("is_single"),
        "money_before",
        (F.col("money_through") - F.col("money_before"))
        .try_cast(MONEY_TYPE)
        .alias("line_amount"),
    )


def _count_packed_runs(
    zones: DataFrame, payouts: DataFrame, starts: DataFrame
) -> DataFrame:
    """Aggregate the batches within packed zones into candidate groups.

    Each zone is joined to the line amounts of its day in arrays of bounded size.
    """
    day_key = [*POOL_KEY, "statement_date", "day_gap"]
    totals = payouts.select(
        *day_key, _to_scaled_units(F.col("line_amount")).alias("total")
    ).where(F.col("total") > 0)
    bucket_counts = totals.groupBy(*day_key).agg(
        F.ceil(F.count("*") / AMOUNTS_PER_SEARCH).alias("parts")
    )
    amount_buckets = (
        totals.join(bucket_counts, day_key)
        .groupBy(*day_key, F.pmod(F.xxhash64("total"), "parts").alias("part"))
        .agg(F.collect_list("total").alias("totals"))
    )
    key_columns = ["currency", "statement_date", "day_gap", "zone"]

    def count_runs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record in (
            batch.slice(row, 1) for batch in record_batches for row in range(len(batch))
        ):
            prefix_sums, all_totals = (
                record[name].flatten().to_numpy() for name in ("sums", "totals")
            )
            for totals_chunk in np.array_split(
                all_totals, len(all_totals) * len(prefix_sums) // LOOKUPS_AT_ONCE + 1
            ):
                total, start, size = _find_runs_with_totals(prefix_sums, totals_chunk)
                multiple = prefix_sums[start] // total
                runs = pa.table(
                    {
                        "total": total,
                        "is_single": size == 1,
                        "size": size,
                        "multiple": multiple,
                    }
                )
                aggregations = [
                    ("size", "count"),
                    ("multiple", "count_distinct"),
                    ("size", "min"),
                ]
                stats = runs.group_by(
                    ["total", "is_single"], use_threads=False
                ).aggregate(aggregations)
                stats = stats.rename_columns(
                    ["total", "is_single", "sets", "room", "fewest"]
                )
                for name in key_columns:
                    stats = stats.append_column(
                        name, pa.repeat(record[name][0], len(stats))
                    )
                yield from stats.to_batches()

    stats_schema = "total long, is_single boolean, sets long, room long, fewest long"
    return (
        salted_join(zones, amount_buckets, POOL_KEY, sample_from=starts)
        .repartition("zone", "day_gap", "part")
        .select(*key_columns, "sums", "totals")
        .mapInArrow(
            count_runs,
            f"{stats_schema}, currency string, statement_date date, day_gap int, zone long",
        )
        .withColumn(
            "line_amount",
            (F.col("total").cast("decimal(19,0)") / AMOUNT_SCALE_FACTOR).cast(
                MONEY_TYPE
            ),
        )
        .drop("total")
    )


def _to_scaled_units(amount: Column) -> Column:
    """Convert an amount to a scaled integer, or to null if it is too large for a packed zone."""
    return F.when(
        F.abs(amount) < MAX_PACKED_AMOUNT,
        (amount.try_cast(MONEY_TYPE) * AMOUNT_SCALE_FACTOR).try_cast("long"),
    )


def _find_runs_with_totals(
    prefix_sums: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the total, start and size of each run that sums to one of ``totals``. Prefix sums must increase from 0."""
    targets = totals[:, None] + prefix_sums[:-1]
    ends = prefix_sums.searchsorted(targets).clip(max=len(prefix_sums) - 1)
    total_indices, starts = np.nonzero(prefix_sums[ends] == targets)
    return totals[total_indices], starts, ends[total_indices, starts] - starts


def _place_claims(candidates: DataFrame, lines: DataFrame, attempt: int) -> DataFrame:
    """Distribute each payout's lines over its candidate groups, best first, as a ``quota`` capped at group capacity.

    On a retry, zones are picked by pseudo-random sampling weighted by capacity. Otherwise all retried lines would
    contend for the same zone again.
    """
    sampling_key = -F.log(
        (F.pmod(F.xxhash64(*CANDIDATE_KEY, F.lit(attempt)), F.lit(1 << 30)) + 1)
        / (1 << 30)
    ) / F.col("room")
    sort_columns = [
        "day_gap",
        "is_netted",
        *([] if attempt else ["fewest"]),
        "lot",
        "zone",
    ]
    ranked = candidates.withColumns(
        {"is_netted": ~F.col("is_single"), "lot": sampling_key}
    )
    ranked = with_running_sums(
        ranked,
        PAYOUT_KEY,
        sort_columns,
        room_through=F.col("room"),
        sets_through=F.col("sets"),
    )
    line_counts = lines.groupBy(*PAYOUT_KEY).agg(
        F.count("*").alias("lines"), F.min("line_id").alias("first_line")
    )
    quota = F.least("room", F.col("lines") - F.col("room_through") + F.col("room"))
    return (
        salted_join(ranked, line_counts, PAYOUT_KEY, sample_from=candidates)
        .select(
            *CANDIDATE_KEY,
            quota.alias("quota"),
            F.col("last_sets_through").alias("candidate_sets"),
            "first_line",
        )
        .where(F.col("quota") > 0)
    )


def _sweep_zones(claims: DataFrame, batches: DataFrame, zones: DataFrame) -> DataFrame:
    """Allocate disjoint batches to the claims, each spanning ``first_place`` to ``last_place``.

    A zone's claims are processed in priority order: netted before single, then nearest day, then least ambiguous. Each
    greedily takes its shortest, then earliest, available batches, which leaves no gaps in runs of equal prices. A
    task's only state is the current zone's occupied positions and, for a packed zone, its prefix sums, which are sorted
    ahead of its claims. A batch that extends into later zones evicts the allocations it overlaps there.
    """
    columns = [*PAYOUT_KEY, "day_gap", "candidate_sets", "zone"]
    schema = (
        claims.select(*columns)
        .schema.toNullable()
        .add("order_count", "long")
        .add("first_place", "long")
    )

    def rank_runs(
        claim: dict,
        listed_runs: pa.ListScalar,
        prefix_sums: np.ndarray | None,
        occupied: bytearray,
    ) -> Iterator[tuple]:
        runs = (
            [np.array([field.to_numpy() for field in listed_runs.values.flatten()])]
            if listed_runs.is_valid
            else []
        )
        if prefix_sums is not None and claim["total"]:
            _, start, size = _find_runs_with_totals(
                prefix_sums, np.array([claim["total"]])
            )
            occupied_before = np.append(
                0, np.cumsum(np.frombuffer(occupied, bool, len(prefix_sums) - 1))
            )
            is_free = occupied_before[start + size] == occupied_before[start]
            runs.append(
                np.array([size, start])[
                    :, is_free & ((size == 1) == claim["is_single"])
                ]
            )
        sizes, starts = np.hstack(runs)
        sort_indices = np.lexsort((starts, sizes))
        return zip(sizes[sort_indices].tolist(), starts[sort_indices].tolist())

    def allocate_runs(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zone = None
        prefix_sums = None
        occupied = bytearray()
        for chunk in chunks:
            allocations = []
            for row, claim in enumerate(
                chunk.select(["zone", "quota", "total", "is_single"]).to_pylist()
            ):
                if claim["zone"] != zone:
                    zone = claim["zone"]
                    prefix_sums = None
                    occupied = bytearray(ZONE_PLACES)
                if not (quota := claim["quota"]):
                    prefix_sums = chunk["sums"][row].values.to_numpy().copy()
                    continue
                for size, start in rank_runs(
                    claim, chunk["runs"][row], prefix_sums, occupied
                ):
                    end = min(start + size, ZONE_PLACES)
                    if occupied.find(1, start, end) < 0:
                        occupied[start:end] = b"\1" * (end - start)
                        allocations.append((row, size, zone + start))
                        if not (quota := quota - 1):
                            break
            if allocations:
                rows, sizes, positions = map(pa.array, zip(*allocations))
                allocated_claims = chunk.select(columns).take(rows)
                yield allocated_claims.append_column(
                    "order_count", sizes
                ).append_column("first_place", positions)

    run = F.struct("order_count", (F.col("first_place") - F.col("zone")).alias("start"))
    listed_runs = (
        batches.join(claims, CANDIDATE_KEY, "left_semi")
        .groupBy(*CANDIDATE_KEY)
        .agg(F.collect_list(run).alias("runs"))
    )
    allocations = (
        claims.join(listed_runs, CANDIDATE_KEY, "left")
        .withColumn("total", _to_scaled_units(F.col("line_amount")))
        .unionByName(zones.select("zone", "sums"), allowMissingColumns=True)
        .repartition("zone")
        .sortWithinPartitions(
            "zone",
            F.col("sums").isNull(),
            "is_single",
            "day_gap",
            "candidate_sets",
            "first_line",
        )
        .mapInArrow(allocate_runs, schema)
        .withColumn("last_place", F.col("first_place") + F.col("order_count") - 1)
        .checkpoint()
    )
    next_zone = F.col("zone") + ZONE_PLACES
    zone_overlaps = (
        allocations.where(F.col("last_place") >= next_zone)
        .select(
            F.explode(F.sequence(next_zone, "last_place", F.lit(ZONE_PLACES))).alias(
                "zone"
            ),
            "last_place",
        )
        .groupBy("zone")
        .agg(F.max("last_place").alias("taken_through"))
    )
    return allocations.join(zone_overlaps, "zone", "left").where(
        F.col("first_place") > F.zeroifnull("taken_through")
    )


def settle_in_passes(
    spark: SparkSession,
    orders_path: str,
    statement_path: str,
    output_dir: str,
    zone: str,
) -> None:
    """Match each successful order and line at most once, and overwrite the ``matches`` and ``open`` outputs.

    The passes run from the strongest evidence to the weakest, each on the rows still unmatched: all rows of a ref and
    currency whose two sides balance, unambiguous mistyped refs, netted lines, and equal amounts. A match is identified
    by its lowest line id, and its order amounts sum exactly to its line amounts.
    """
    ensure_checkpoint_dir(spark)
    validate_schema(spark, orders_path, ORDER)
    validate_schema(spark, statement_path, STATEMENT_LINE_SCHEMA)
    orders = spark.read.schema(ORDER).parquet(orders_path)
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(statement_path)
    rows = (
        union_orders_and_lines(orders, lines, zone)
        .where(F.col("status") == "SUCCESS")
        .checkpoint()
    )

    is_order = F.col("is_order")
    amount = F.col("amount").cast(MONEY_TOTAL_TYPE)
    balanced_refs = (
        rows.groupBy("currency", "channel_ref")
        .agg(
            F.min(F.when(~is_order, F.col("row_id"))).alias("match_id"),
            (
                F.bool_or(is_order)
                & (F.sum(F.when(is_order, amount).otherwise(-amount)) == 0)
            ).alias("balanced"),
        )
        .where(F.col("balanced"))
    )
    rows = (
        salted_join(rows, balanced_refs, ["currency", "channel_ref"], "left")
        .drop("balanced")
        .checkpoint()
    )
    matches = rows.where(F.col("match_id").isNotNull()).withColumn(
        "method", F.lit("REF")
    )

    passes = {
        "MISTYPED_REF": _unambiguous_typo_matches,
        "NETTED": explain_netted_lines,
        "AMOUNT": pair_equal_amounts,
    }
    for method, find_pairs in passes.items():
        rows = rows.where(F.col("match_id").isNull()).drop("match_id")
        unpivoted_ids = F.explode(
            F.create_map(F.lit(True), "order_id", F.lit(False), "line_id")
        )
        members = find_pairs(rows).select(
            unpivoted_ids.alias("is_order", "row_id"),
            F.col("line_id").alias("match_id"),
        )
        rows = rows.join(
            members.distinct(), ["is_order", "row_id"], "left"
        ).checkpoint()
        matches = matches.unionByName(
            rows.where(F.col("match_id").isNotNull()).withColumn(
                "method", F.lit(method)
            )
        )

    side = F.when(is_order, "ORDER").otherwise("LINE")
    item_columns = [
        side.alias("side"),
        F.col("row_id").alias("item_id"),
        "currency",
        "amount",
    ]
    matches.select(*item_columns, "method", "match_id").write.mode("overwrite").parquet(
        f"{output_dir}/matches"
    )
    rows.where(F.col("match_id").isNull()).select(*item_columns).write.mode(
        "overwrite"
    ).parquet(f"{output_dir}/open")


def _unambiguous_typo_matches(rows: DataFrame) -> DataFrame:
    """Return the mistyped-ref pairs whose line and order appear in no other pair."""
    pairs = pair_mistyped_refs(rows).select("line_id", "order_id").checkpoint()
    order_per_line = pairs.groupBy("line_id").agg(
        F.when(F.count("*") == 1, F.min("order_id")).alias("order_id")
    )
    line_per_order = pairs.groupBy("order_id").agg(
        F.when(F.count("*") == 1, F.min("line_id")).alias("line_id")
    )
    return order_per_line.join(line_per_order, ["line_id", "order_id"])


def multi_pass_reconciliation(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Reconcile successful orders and lines in passes, and return each with its method and match id, or as ``OPEN``."""
    work_dir = new_work_dir(spark)
    orders_path = f"{data_dir}/payment_order.parquet"
    statement_path = f"{data_dir}/channel_statement.parquet"
    settle_in_passes(spark, orders_path, statement_path, work_dir, zone)
    open_items = spark.read.parquet(f"{work_dir}/open").withColumn(
        "method", F.lit("OPEN")
    )
    return spark.read.parquet(f"{work_dir}/matches").unionByName(
        open_items, allowMissingColumns=True
    )


def learn_channel_patterns(
    orders: DataFrame, lines: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Learn how the channel reports orders from one-to-one ref matches. ``orders`` must have a business ``day`` column.

    Returns three probability tables: the reporting delay in days, the amount conversion (such as a fee, rounding or
    currency exchange), and the line status reported for each order status. Regardless of table size, a delay must
    occur in at least ``min_support`` pairs, and a conversion for at least ``min_support`` distinct amounts.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    order_rows = orders.select(
        "channel_ref", F.struct("amount", "currency", "status", "day").alias("order")
    )
    line_rows = lines.select(
        "channel_ref",
        F.struct("amount", "currency", "status", "statement_date").alias("line"),
    )
    pairs = (
        order_rows.unionByName(line_rows, allowMissingColumns=True)
        .where(F.col("channel_ref").isNotNull())
        .groupBy("channel_ref")
        .agg(
            ((F.count("order") == 1) & (F.count("line") == 1)).alias("is_pair"),
            F.max("order").alias("order"),
            F.max("line").alias("line"),
        )
        .where(F.col("is_pair"))
        .select("order", "line")
        .checkpoint()
    )
    share = F.count("*") / max(pairs.count(), 1)

    delays = pairs.groupBy(
        F.datediff("line.statement_date", "order.day").alias("day_gap")
    )
    delays = delays.agg(share.alias("delay_share"), F.count("*").alias("pairs")).where(
        F.col("pairs") >= min_support
    )

    # An amount difference may come from a rate or from a fixed offset. Each pair counts towards both hypotheses, and
    # only a real pattern gains support from many distinct amounts.
    rate = F.try_divide("line.amount", "amount").try_cast("decimal(9,3)")
    rate_rule = F.struct(rate.alias("rate"), F.lit(0).alias("shift"))
    offset_rule = F.struct(
        F.lit(1).alias("rate"), (F.col("line.amount") - F.col("amount")).alias("shift")
    )
    reported_amount = (F.col("amount") * F.col("rate") + F.col("shift")).try_cast(
        MONEY_TYPE
    )
    conversions = (
        pairs.select(
            "order.amount",
            "line",
            F.nullif("line.currency", "order.currency").alias("new_currency"),
        )
        .select("*", F.inline(F.array_distinct(F.array(rate_rule, offset_rule))))
        .where(reported_amount == F.col("line.amount"))
        .groupBy("rate", "shift", "new_currency")
        .agg(
            share.alias("conversion_share"), F.count_distinct("amount").alias("amounts")
        )
        .where(F.col("amounts") >= min_support)
    )
    statuses = (
        pairs.groupBy("order.status", F.col("line.status").alias("line_status"))
        .agg(F.count("*").alias("reported"))
        .join(orders.groupBy("status").count(), "status")
        .select(
            "status",
            "line_status",
            (F.col("reported") / F.col("count")).alias("status_share"),
        )
    )
    return delays, conversions, statuses


def with_ref_blocking_keys(rows: DataFrame) -> DataFrame:
    """Return each row with an empty ``ref_clue``, plus a copy per deletion variant of its ref found on both sides."""
    ensure_checkpoint_dir(rows.sparkSession)
    row_key = ["is_order", "row_id"]
    variants = (
        rows.withColumn("spelling", _normalised_ref())
        .where(F.length("spelling") <= MAX_NORMALISED_REF_LENGTH)
        .select(
            *row_key, F.explode(_deletion_variants(F.col("spelling"))).alias("shared")
        )
    )
    order_variants = variants.where(F.col("is_order"))
    line_variants = variants.where(~F.col("is_order"))
    order_variants = prefilter_by_keys(
        order_variants, line_variants, ["shared"]
    ).checkpoint()
    variants = order_variants.unionByName(
        prefilter_by_keys(line_variants, order_variants, ["shared"]).checkpoint()
    )
    variant_flags = variants.groupBy("shared").agg(
        (F.min("is_order") != F.max("is_order")).alias("on_both_sides")
    )
    shared_variants = salted_join(
        variants, variant_flags.where(F.col("on_both_sides")), ["shared"]
    )
    keyed_rows = rows.join(
        shared_variants.select(
            *row_key, F.concat(F.lit("~"), "shared").alias("ref_clue")
        ),
        row_key,
    )
    return rows.withColumn("ref_clue", F.lit("")).unionByName(keyed_rows)


def _predict_lines(
    orders: DataFrame, patterns: DataFrame, probes: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` orders by ``fit`` for each ``PREDICTION_KEY`` in ``probes``.

    The prefilter is approximate, so a few other keys may be returned too.

    More pairs yield more conversions, so the product of orders and patterns grows faster than the input tables. It is
    never shuffled: patterns are applied within tasks, once per distinct amount, and the results are prefiltered to
    those that a line may match.
    """
    order_columns = ["amount", "currency", "status"]
    line_columns = ["line_amount", "line_currency", "line_status"]
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Orders in one group score the same against every line, unless a row is duplicated, so only the top few can rank.
    group_key = [*order_columns, "day", "ref_clue"]
    candidates = (
        orders.groupBy(*group_key, F.col("row_id").alias("order_id"))
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*group_key).orderBy(F.desc("copies"), "order_id")
            ),
        )
        .where(F.col("place") <= places)
        .drop("place")
        .checkpoint()
    )

    # The input is small but expensive to process, so set the partition count explicitly instead of by data size.
    reported_amount = (F.col("amount") * F.col("rate") + F.col("shift")).try_cast(
        MONEY_TYPE
    )
    predicted = (
        candidates.select(*order_columns)
        .distinct()
        .repartition(num_partitions)
        .join(F.broadcast(patterns), "status")
        .withColumns(
            {
                "line_amount": reported_amount,
                "line_currency": F.coalesce("new_currency", "currency"),
            }
        )
        .select(
            *order_columns,
            *line_columns,
            (F.col("status_share") * F.col("conversion_share")).alias("share"),
        )
    )
    outcomes = (
        prefilter_by_keys(predicted, probes, line_columns)
        .groupBy(*order_columns, *line_columns)
        .agg(F.sum("share").alias("share"))
    )

    # Each prediction key has at most a few candidates per pattern, so one shuffle covers both aggregation and ranking.
    return (
        prefilter_by_keys(
            salted_join(candidates, outcomes, order_columns), probes, PREDICTION_KEY
        )
        .select(
            *PREDICTION_KEY, "order_id", (F.col("share") * F.col("copies")).alias("fit")
        )
        .repartition(*PREDICTION_KEY)
        .groupBy(*PREDICTION_KEY, "order_id")
        .agg(F.sum("fit").alias("fit"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*PREDICTION_KEY).orderBy(F.desc("fit"), "order_id")
            ),
        )
        .where(F.col("place") <= places)
    )


def learned_line_matching(
    spark: SparkSession,
    data_dir: str,
    zone: str = BUSINESS_ZONE,
    places: int = 3,
    min_support: int = 3,
) -> DataFrame:
    """Rank the most likely unmatched orders for each unmatched line, using patterns learned from matched pairs.

    ``likelihood`` is the probability that the channel reports the order as exactly that line. Candidates with a
    ``similar_ref`` rank first, since refs are rarely similar by chance. A line with no candidates is returned once,
    with a null order.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lines = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(
        f"{data_dir}/channel_statement.parquet"
    )
    order_day = business_date("created_at", zone)
    delays, conversions, statuses = learn_channel_patterns(
        orders.withColumn("day", order_day), lines, min_support
    )

    unmatched = (
        union_orders_and_lines(orders, lines, zone)
        .where(F.col("unmatched"))
        .checkpoint()
    )
    unmatched = with_ref_blocking_keys(unmatched).checkpoint()

    # Both collected lists are bounded: this one by four order and two line statuses, the delays below by the date range.
    status_list = statuses.agg(F.collect_list(F.struct(*statuses.columns))).scalar()
    patterns = conversions.withColumn("statuses", status_list).select(
        *conversions.columns, F.inline("statuses")
    )

    # Expand each order into its predicted lines, and each line into its possible order dates. Lines that share a
    # prediction key rank its orders identically, so the top few per key are enough.
    line_renames = {"row_id": "line_id"} | {
        name: f"line_{name}" for name in ("amount", "currency", "status")
    }
    unmatched_lines = unmatched.where(~F.col("is_order")).withColumnsRenamed(
        line_renames
    )
    probes = (
        unmatched_lines.withColumn(
            "habits", delays.agg(F.collect_list(F.struct(*delays.columns))).scalar()
        )
        .select("*", F.inline("habits"))
        .withColumn("day", F.date_sub("day", "day_gap"))
        .select(*PREDICTION_KEY, "line_id", "day_gap", "delay_share")
    )
    predictions = _predict_lines(
        unmatched.where(F.col("is_order")), patterns, probes, places
    )

    rank_window = Window.partitionBy("line_id").orderBy(
        F.desc("similar_ref"), F.desc("likelihood"), "order_id"
    )
    ranked = (
        salted_join(probes, predictions, PREDICTION_KEY)
        .groupBy("line_id", "order_id", "day_gap")
        .agg(
            F.bool_or(F.col("ref_clue") != "").alias("similar_ref"),
            F.max(F.col("fit") * F.col("delay_share")).alias("likelihood"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select("line_id", "place", "order_id", "day_gap", "similar_ref", "likelihood")
    )
    return unmatched_lines.select("line_id").distinct().join(ranked, "line_id", "left")


def linked_payment_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders linked by shared or mixed-up channel refs into cases for investigation.

    An order number is linked to every ref on its order row or its callbacks. A case is a connected component with at
    least two order numbers, and is identified by the smallest of them.
    """
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    events = spark.read.schema(STATUS_EVENT_SCHEMA).parquet(
        f"{data_dir}/status_event.parquet"
    )

    ensure_checkpoint_dir(spark)
    links = orders.select("order_no", "channel_ref").unionByName(
        events.select("order_no", "channel_ref")
    )
    links = links.dropna().distinct().checkpoint()

    # A ref's anchor is its smallest order number. Each order with a shared ref is mapped to its smallest anchor.
    refs = links.groupBy("channel_ref").agg(
        F.min("order_no").alias("anchor"), F.count("*").alias("holders")
    )
    shared_links = salted_join(
        links, refs.where(F.col("holders") > 1), ["channel_ref"]
    ).checkpoint()
    min_anchors = shared_links.groupBy("order_no").agg(F.min("anchor").alias("home"))

    # Build the graph from anchors only, so the many orders sharing a placeholder ref collapse into a single node.
    edges = salted_join(shared_links, min_anchors, ["order_no"]).select(
        "anchor", "home"
    )
    roots = connected_components(edges).withColumnRenamed("node", "home")
    members = salted_join(min_anchors, roots, ["home"], "left")
    members = members.select(
        "order_no", F.coalesce("root", "home").alias("case_id")
    ).checkpoint()

    # Attribute each ref to its anchor so that it is counted only once.
    ref_counts = refs.groupBy(F.col("anchor").alias("order_no")).agg(
        F.count("*").alias("refs")
    )
    cases = (
        members.join(ref_counts, "order_no", "left")
        .groupBy("case_id")
        .agg(F.count("*").alias("order_count"), F.sum("refs").alias("ref_count"))
    )
    return salted_join(members, cases, ["case_id"]).select(
        "order_no", "case_id", "order_count", "ref_count"
    )
