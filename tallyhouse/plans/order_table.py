"""Manage the order table: create, query, validate, append, upsert, delete and compact.

The table is a Parquet directory partitioned by ``business_date``, with each file sorted by id. Parquet does not enforce
constraints or unique keys, so every job that adds orders validates them before writing. An index from order number to
business date is updated on every change. It supports uniqueness checks across partitions and point lookups.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain import (
    BUSINESS_ZONE,
    CURRENCY_FORMAT,
    MAX_LENGTHS,
    ORDER_STATUSES,
    TEST_MERCHANTS,
)
from tallyhouse.functions.payments import UTC_TEXT_OPTIONS, business_date
from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.sources.files import UNIQUE_ATTEMPT_OPTIONS, read_partitions
from tallyhouse.sources.indexes import (
    ORDER_NUMBER_INDEX,
    ORDER_REF_INDEX,
    compute_bucket_count,
)
from tallyhouse.sources.schemas import (
    ORDER,
    ORDER_LOOKUP_SCHEMA,
    LINEAGE_FIELDS,
    STORED_ORDER_SCHEMA,
)
from tallyhouse.sources.storage import (
    ORDER_WRITE_OPTIONS,
    validate_file_schemas,
    validate_schema,
    ensure_checkpoint_dir,
    finish_interrupted_rewrite,
    index_order_numbers,
    new_work_dir,
    read_validated,
    staged_rewrite,
    list_partition_dates,
)

REQUIRED_COLUMNS = [name for name in ORDER.names if name != "channel_ref"]
UNIQUE_KEYS = ["id", "order_no"]
IMMUTABLE_COLUMNS = ["order_no", "merchant_id", "amount", "currency", "created_at"]
MUTABLE_COLUMNS = ["status", "channel_ref", "updated_at"]


class ConstraintError(ValueError):
    """Raised when a load would violate a table's constraints or unique keys, or overwrite its existing rows."""


def create_order_table(
    spark: SparkSession,
    export_path: str,
    table_path: str,
    zone: str,
    quarantine_path: str | None = None,
) -> None:
    """Load an order export into a table partitioned by business date, enforcing all constraints and unique keys.

    If ``quarantine_path`` is set, violating rows are written there with their ``outcome``, and exact duplicates are
    deduplicated. Otherwise, any violation or duplicate fails the load. The load is idempotent, but if the table already
    contains any other order, or a different version of one, it raises and leaves the table unchanged.
    """
    export = read_validated(spark, export_path, ORDER).select(*ORDER.names)
    finish_interrupted_rewrite(spark, table_path, "business_date")

    if quarantine_path:
        validated = validate_export(export)
        export = validated.where(F.col("outcome") == "LOADED").select(*ORDER.names)
    else:
        enforce_constraints(export, UNIQUE_KEYS)

    if list_partition_dates(spark, table_path, "business_date"):
        stored = read_validated(spark, table_path, STORED_ORDER_SCHEMA).select(
            *ORDER.names, "business_date"
        )
        conflict = stored.subtract(
            export.withColumn("business_date", business_date("created_at", zone))
        ).first()
        if conflict:
            raise ConstraintError(
                f"{table_path} is in use: its order {conflict.id} is not among those to be loaded"
            )

    if quarantine_path:
        rejected = validated.where(F.col("outcome") != "LOADED")
        rejected.hint("rebalance").write.mode("overwrite").parquet(quarantine_path)

    for index in (ORDER_NUMBER_INDEX, ORDER_REF_INDEX):
        index.discard(spark, table_path)
    export = export.withColumn("business_date", business_date("created_at", zone))
    load_metrics = Observation()
    (
        export.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in LINEAGE_FIELDS}
        )
        .select(*STORED_ORDER_SCHEMA.names)
        .hint("rebalance", "business_date")
        .observe(load_metrics, F.count("*").alias("orders"))
        .sortWithinPartitions("business_date", "id")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **ORDER_WRITE_OPTIONS)
        .partitionBy("business_date")
        .parquet(table_path)
    )
    ORDER_NUMBER_INDEX.build(
        export, table_path, compute_bucket_count(load_metrics.get["orders"])
    )


def open_order_table(spark: SparkSession, table_path: str) -> None:
    """Recover the table and its indexes from an interrupted write, and build the order number index if missing."""
    finish_interrupted_rewrite(spark, table_path, "business_date")
    if not ORDER_NUMBER_INDEX.layout(spark, table_path).read():
        index_order_numbers(spark, table_path)


def rebuild_order_indexes(spark: SparkSession, table_path: str) -> None:
    """Rebuild the table's indexes, compacting their incremental changes into one file per bucket.

    The bucket count of the order number index is also recomputed from the current table size.
    """
    finish_interrupted_rewrite(spark, table_path, "business_date")
    orders = read_validated(spark, table_path, STORED_ORDER_SCHEMA)
    ORDER_NUMBER_INDEX.build(orders, table_path)
    if layout := ORDER_REF_INDEX.layout(spark, table_path).read():
        ORDER_REF_INDEX.build(orders, table_path, layout["buckets"])


def validate_export(export: DataFrame) -> DataFrame:
    """Return an export's distinct rows with ``copies`` and ``outcome``. All rows in a key conflict are rejected."""
    ensure_checkpoint_dir(export.sparkSession)
    rows = (
        export.groupBy(*ORDER.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("outcome", F.when(violated_constraints() != "", "INVALID"))
        .checkpoint()
    )
    valid = rows.where(F.col("outcome").isNull())
    for key in UNIQUE_KEYS:
        dup_keys = valid.groupBy(key).count().where(F.col("count") > 1)
        rows = salted_join(
            rows,
            dup_keys.select(key, F.lit(f"DUPLICATE_{key.upper()}").alias("clash")),
            [key],
            "left",
        )
        rows = rows.withColumn("outcome", F.coalesce("outcome", "clash")).drop("clash")
    return (
        rows.fillna({"outcome": "LOADED"})
        .select(*ORDER.names, "copies", "outcome")
        .checkpoint()
    )


def enforce_constraints(
    orders: DataFrame, keys: list[str], stored: DataFrame | None = None
) -> None:
    """Raise if a new order violates a constraint, or shares one of the ``keys`` with another new or stored order."""
    key_values = F.inline(
        F.array(*[F.struct(F.lit(key), F.col(key).cast("string")) for key in keys])
    )
    key_rows = orders.select(
        key_values.alias("key", "value"), violated_constraints().alias("broken")
    )
    if stored is not None:
        key_rows = key_rows.unionByName(
            stored.select(key_values.alias("key", "value")), allowMissingColumns=True
        )

    # Find the first violation from counts alone to keep a hash aggregate. The violated rules are looked up afterwards.
    def find_violations(*group_cols: Column | str) -> DataFrame:
        is_invalid = F.col("broken") != ""
        return (
            key_rows.groupBy(*group_cols)
            .agg(
                F.count("*").alias("all"),
                F.count("broken").alias("new"),
                F.bool_or(is_invalid).alias("invalid"),
            )
            .where(F.col("invalid") | ((F.col("new") > 0) & (F.col("all") > 1)))
        )

    # Equal keys have equal hashes, so a valid batch can pass without shuffling the keys themselves.
    if find_violations(F.xxhash64("key", "value")).isEmpty():
        return
    if violation := find_violations("key", "value").orderBy("key", "value").first():
        matching_rows = key_rows.where(
            (F.col("key") == violation.key) & F.col("value").eqNullSafe(violation.value)
        )
        key_conflict = (
            f"{violation.key}:{'REPEATED' if violation.new > 1 else 'ALREADY_STORED'}"
        )
        reason = matching_rows.agg(F.max("broken")).first()[0] or key_conflict
        raise ConstraintError(
            f"no order was stored, because {violation.key} {violation.value} breaks {reason}"
        )


def checked_first_load(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Create a working order table from unvalidated staged rows, and return each distinct row with its outcome."""
    work_dir = new_work_dir(spark)
    export_path = f"{data_dir}/staged_order.parquet"
    create_order_table(
        spark, export_path, f"{work_dir}/orders", zone, f"{work_dir}/quarantine"
    )

    row_struct = F.struct(*ORDER.names).alias("row")
    counts = (
        spark.read.schema(ORDER)
        .parquet(export_path)
        .groupBy(row_struct)
        .agg(F.count("*").alias("copies"))
    )
    loaded = (
        spark.read.schema(STORED_ORDER_SCHEMA)
        .parquet(f"{work_dir}/orders")
        .select(row_struct, "business_date")
        .join(counts, "row")
        .select("row.*", "copies", F.lit("LOADED").alias("outcome"), "business_date")
    )
    return loaded.unionByName(
        spark.read.parquet(f"{work_dir}/quarantine"), allowMissingColumns=True
    )


def scan_orders(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Create the order table from the export, validate its schema and read it back."""
    table_path = f"{new_work_dir(spark)}/orders"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    return read_validated(spark, table_path, STORED_ORDER_SCHEMA).select(
        *ORDER.names, "business_date"
    )


def load_business_day(spark: SparkSession, table_path: str, day: date) -> DataFrame:
    """Read one business date's partition. Other partitions are never opened, and only listed if this one is empty."""
    orders = read_partitions(
        spark, table_path, STORED_ORDER_SCHEMA, "business_date", [day]
    )
    if files := orders.inputFiles():
        validate_file_schemas(spark, files, STORED_ORDER_SCHEMA)
    else:
        # An empty partition must not mask a missing table.
        validate_schema(spark, table_path, STORED_ORDER_SCHEMA, [day])
    return orders.select(*ORDER.names, "business_date")


def orders_for_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 3, 10),
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Create a working copy of the order table and return the orders for one business date."""
    table_path = f"{new_work_dir(spark)}/orders"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    return load_business_day(spark, table_path, day)


def merchant_orders(
    spark: SparkSession, data_dir: str, merchants: Sequence[str] = TEST_MERCHANTS
) -> DataFrame:
    """Return all orders for the given merchants. Matching is sensitive to case, whitespace and Unicode form."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    return orders.where(F.col("merchant_id").isin(list(merchants))).select(*ORDER.names)


def find_order(
    spark: SparkSession,
    table_path: str,
    order_no: str | None,
    beside_writer: bool = False,
) -> DataFrame:
    """Look up an order by exact order number across all dates, returning an empty DataFrame if there is no match.

    A single index bucket identifies the partition, and Parquet Bloom filters prune the row groups within it. Any
    interrupted write is completed first. Set ``beside_writer`` if another job may be writing concurrently: the lookup
    is then read-only and sees the orders from all committed changes. While that job is rebuilding the index, the
    lookup falls back to the Bloom filters of all partitions.
    """
    is_match = F.col("order_no") == order_no
    if not beside_writer:
        open_order_table(spark, table_path)
    elif not ORDER_NUMBER_INDEX.layout(spark, table_path).read():
        return (
            read_validated(spark, table_path, STORED_ORDER_SCHEMA)
            .where(is_match)
            .select(*ORDER.names, "business_date")
        )
    lookup_keys = spark.range(1, numPartitions=1).select(
        F.lit(order_no).cast("string").alias("order_no")
    )
    entry = ORDER_NUMBER_INDEX.find(lookup_keys, table_path).where(is_match).first()
    if not entry:
        return (
            spark.createDataFrame([], STORED_ORDER_SCHEMA)
            .limit(0)
            .select(*ORDER.names, "business_date")
        )
    return load_business_day(spark, table_path, entry.business_date).where(is_match)


def lookup_order(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Look up the first, the last, a space-padded and an unknown order number in a working copy of the order table."""
    export_path = f"{data_dir}/payment_order.parquet"
    table_path = f"{new_work_dir(spark)}/orders"
    create_order_table(spark, export_path, table_path, zone)

    export = spark.read.schema(ORDER).parquet(export_path)
    first_order_no, last_order_no = export.agg(
        F.min_by("order_no", "id"), F.max_by("order_no", "id")
    ).first()
    matches = find_order(spark, table_path, first_order_no)
    for order_no in (last_order_no, f"{first_order_no} ", "PO_unknown"):
        matches = matches.unionByName(find_order(spark, table_path, order_no))
    return matches.distinct()


def find_by_order_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requested order, with its lookup count."""
    orders = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    lookups = spark.read.schema(ORDER_LOOKUP_SCHEMA).parquet(
        f"{data_dir}/order_lookup.parquet"
    )

    # Pre-aggregate so that a heavily polled order number contributes only one row to the join.
    lookup_counts = lookups.groupBy("order_no").agg(F.count("*").alias("lookups"))
    return orders.join(lookup_counts, "order_no").select(*ORDER.names, "lookups")


def violated_constraints() -> Column:
    """The constraints that the order in this row breaks, like ``id:NOT_NULL,amount:CHECK``; empty text for none."""
    rules = {
        **{f"{name}:NOT_NULL": F.isnull(name) for name in REQUIRED_COLUMNS},
        **{
            f"{name}:TOO_LONG": F.length(name) > limit
            for name, limit in MAX_LENGTHS.items()
        },
        "amount:CHECK": F.col("amount") <= 0,
        "currency:CHECK": ~F.col("currency").rlike(CURRENCY_FORMAT),
        "status:CHECK": ~F.col("status").isin(ORDER_STATUSES),
    }
    return F.concat_ws(
        ",", *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every not-null, length and check constraint violation in the staged orders."""
    staged = spark.read.schema(ORDER).parquet(f"{data_dir}/staged_order.parquet")
    return (
        staged.select(
            "id",
            "order_no",
            F.explode(F.split(violated_constraints(), ",")).alias("violation"),
        )
        .where(F.col("violation") != "")
        .groupBy(
            "id",
            "order_no",
            F.substring_index("violation", ":", 1).alias("column_name"),
            F.substring_index("violation", ":", -1).alias("rule_name"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids and order numbers that are duplicated in the staged rows or already exist in the stored orders."""
    staged = spark.read.schema(ORDER).parquet(f"{data_dir}/staged_order.parquet")
    stored = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    keys = F.create_map(
        F.lit("id"), F.col("id").cast("string"), F.lit("order_no"), F.col("order_no")
    )

    staged_keys = (
        staged.groupBy(*ORDER.names)
        .agg(F.count("*").alias("copies"))
        .select(F.explode(keys).alias("key_name", "key_value"), "copies")
        .where(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(F.sum("copies").alias("staged_rows"), F.count("*").alias("distinct_rows"))
    )
    stored_keys = stored.select(
        F.explode(keys).alias("key_name", "key_value"),
        F.lit(True).alias("already_stored"),
    )
    return (
        staged_keys.join(stored_keys, ["key_name", "key_value"], "left")
        .fillna({"already_stored": False})
        .where((F.col("staged_rows") > 1) | F.col("already_stored"))
    )


def immutable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every staged change to an immutable column, with the before and after values as strings."""
    staged = spark.read.schema(ORDER).parquet(f"{data_dir}/staged_order.parquet")
    stored = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")

    before = stored.select("id", F.struct(*IMMUTABLE_COLUMNS).alias("before"))
    after = staged.select("id", F.struct(*IMMUTABLE_COLUMNS).alias("after")).distinct()
    changed = salted_join(after, before, ["id"], sample_from=staged).where(
        F.col("before") != F.col("after")
    )

    def format_value(version: str, name: str) -> Column:
        value = F.col(f"{version}.{name}")
        if name == "created_at":
            return F.when(
                value.isNotNull(), F.to_csv(F.struct(value), UTC_TEXT_OPTIONS)
            )
        return value.cast("string")

    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            format_value("before", name).alias("before_value"),
            format_value("after", name).alias("after_value"),
        )
        for name in IMMUTABLE_COLUMNS
    ]
    return (
        changed.select("id", F.inline(F.array(*comparisons)))
        .where(~F.col("before_value").eqNullSafe(F.col("after_value")))
        .distinct()
    )


def append_staged_orders(
    spark: SparkSession, staged_path: str, table_path: str, output_dir: str, zone: str
) -> None:
    """Append the staged rows that satisfy the table's constraints and unique keys, and write the rest to ``refused``.

    Order numbers are checked against the index, which covers all partitions. The id check reads only the batch's id
    range. The append is idempotent: a rerun finds that the keys already exist and adds nothing.
    """
    ensure_checkpoint_dir(spark)
    staged = read_validated(spark, staged_path, ORDER)
    open_order_table(spark, table_path)
    in_id_range = F.col("id").between(*staged.agg(F.min("id"), F.max("id")).first())
    existing_by_key = {
        "id": read_validated(spark, table_path, STORED_ORDER_SCHEMA).where(in_id_range),
        "order_no": ORDER_NUMBER_INDEX.find(staged, table_path),
    }

    rows = staged.distinct().withColumn(
        "reason", F.nullif(violated_constraints(), F.lit(""))
    )
    for key in UNIQUE_KEYS:
        existing_keys = existing_by_key[key].select(
            key, F.lit(f"{key}:ALREADY_STORED").alias("clash")
        )
        rows = salted_join(rows, existing_keys, [key], "left", sample_from=staged)
        rows = rows.withColumn("reason", F.coalesce("reason", "clash")).drop("clash")
    rows = rows.checkpoint()

    # When two new rows share a key there is no way to tell which is correct, so reject both.
    candidates = rows.where(F.col("reason").isNull())
    for key in UNIQUE_KEYS:
        dup_keys = candidates.groupBy(key).count().where(F.col("count") > 1)
        dup_keys = dup_keys.select(key, F.lit(f"{key}:REPEATED").alias("clash"))
        rows = salted_join(rows, dup_keys, [key], "left", sample_from=staged)
        rows = rows.withColumn("reason", F.coalesce("reason", "clash")).drop("clash")
    rows = rows.select(*ORDER.names, "reason").persist()

    rejected = rows.where(F.col("reason").isNotNull())
    rejected.hint("rebalance").write.mode("overwrite").parquet(f"{output_dir}/refused")
    new_orders = (
        rows.where(F.col("reason").isNull())
        .drop("reason")
        .withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in LINEAGE_FIELDS}
        )
        .withColumn("business_date", business_date("created_at", zone))
    )
    with staged_rewrite(new_orders, table_path, "business_date", None) as staged_copy:
        (
            staged_copy.hint("rebalance", "business_date")
            .sortWithinPartitions("business_date", "id")
            .write.mode("append")
            .options(**UNIQUE_ATTEMPT_OPTIONS, **ORDER_WRITE_OPTIONS)
            .partitionBy("business_date")
            .parquet(table_path)
        )
    rows.unpersist()


def append_orders(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Append the staged rows to a working copy of the order table and return it with an ``is_new`` flag."""
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    append_staged_orders(
        spark, f"{data_dir}/staged_order.parquet", table_path, work_dir, zone
    )

    before = spark.read.schema(ORDER).parquet(f"{data_dir}/payment_order.parquet")
    after = (
        spark.read.schema(STORED_ORDER_SCHEMA)
        .parquet(table_path)
        .select(*ORDER.names, "business_date")
    )
    return after.join(
        before.select("id", F.lit(False).alias("is_new")), "id", "left"
    ).fillna({"is_new": True})


def classify_staged_versions(
    staged: DataFrame, stored: DataFrame, existing_order_nos: DataFrame
) -> DataFrame:
    """Assign the staged rows either a rejection ``reason`` or a ``merge_action``. Stale versions get neither."""
    ensure_checkpoint_dir(staged.sparkSession)
    validated = (
        staged.select(*ORDER.names, violated_constraints().alias("reason"))
        .distinct()
        .checkpoint()
    )
    valid = validated.where(F.col("reason") == "").drop("reason")

    # Keep only the latest version of each id. Earlier versions are stale and do not count as conflicts.
    latest = (
        valid.groupBy("id", "updated_at")
        .agg(F.count("*").alias("versions"))
        .groupBy("id")
        .agg(
            F.max("updated_at").alias("latest_at"),
            F.max_by("versions", "updated_at").alias("versions"),
        )
        .join(
            stored.select(
                "id", F.struct(*IMMUTABLE_COLUMNS, "updated_at").alias("stored")
            ),
            "id",
            "left",
        )
    )
    candidates = (
        salted_join(valid, latest, ["id"])
        .where(F.col("updated_at") == F.col("latest_at"))
        .checkpoint()
    )

    is_new = F.col("stored").isNull()
    is_tied = F.col("versions") > 1
    conflicting_order_nos = (
        candidates.where(is_new & ~is_tied)
        .select("order_no")
        .unionByName(existing_order_nos.select("order_no"))
        .groupBy("order_no")
        .agg((F.count("*") > 1).alias("number_contested"))
        .where(F.col("number_contested"))
    )
    stored_immutable_values = F.struct(
        *[f"stored.{name}" for name in IMMUTABLE_COLUMNS]
    )
    reason = (
        F.when(is_tied, "TIED_VERSIONS")
        .when(is_new & F.col("number_contested"), "ORDER_NO_TAKEN")
        .when(
            ~is_new & (F.struct(*IMMUTABLE_COLUMNS) != stored_immutable_values),
            "IMMUTABLE_CHANGE",
        )
    )
    action = F.when(is_new, "INSERTED").when(
        F.col("updated_at") > F.col("stored.updated_at"), "UPDATED"
    )
    return (
        salted_join(candidates, conflicting_order_nos, ["order_no"], "left")
        .select(
            *ORDER.names,
            reason.alias("reason"),
            F.when(reason.isNull(), action).alias("merge_action"),
        )
        .unionByName(validated.where(F.col("reason") != ""), allowMissingColumns=True)
    )


def merge_staged_orders(
    spark: SparkSession, staged_path: str, table_path: str, output_dir: str, zone: str
) -> None:
    """Upsert a later export into the table: insert new orders and update only the mutable columns of existing ones.

    Invalid and conflicting rows are written to ``refused`` with the reason. Inserted and updated ids are appended to
    the ``changes`` log. Only the affected partitions are rewritten, and the upsert is idempotent.
    """
    staged = read_validated(spark, staged_path, ORDER)
    open_order_table(spark, table_path)
    stored = read_validated(spark, table_path, STORED_ORDER_SCHEMA)
    classified = classify_staged_versions(
        staged, stored, ORDER_NUMBER_INDEX.find(staged, table_path)
    ).checkpoint()

    rejected = classified.where(F.col("reason").isNotNull()).drop("merge_action")
    rejected.hint("rebalance").write.mode("overwrite").parquet(f"{output_dir}/refused")

    changes = classified.where(F.col("merge_action").isNotNull())
    changes = changes.withColumn("business_date", business_date("created_at", zone))
    change_log = changes.select("id", "business_date", "merge_action")
    change_log.write.mode("append").options(**UNIQUE_ATTEMPT_OPTIONS).parquet(
        f"{output_dir}/changes"
    )

    dates = [
        row.business_date
        for row in changes.select("business_date").distinct().collect()
    ]
    inserts = changes.where(F.col("merge_action") == "INSERTED").select(
        *ORDER.names, "business_date"
    )
    updates = changes.where(F.col("merge_action") == "UPDATED").select(
        "id", F.struct(*MUTABLE_COLUMNS).alias("new")
    )
    merged = (
        stored.where(F.col("business_date").isin(dates))
        .join(updates, "id", "left")
        .withColumn("new", F.coalesce("new", F.struct(*MUTABLE_COLUMNS)))
        .withColumns({name: F.col(f"new.{name}") for name in MUTABLE_COLUMNS})
        .select(*STORED_ORDER_SCHEMA.names)
        .unionByName(inserts, allowMissingColumns=True)
    )
    with staged_rewrite(merged, table_path, "business_date", dates) as staged_copy:
        (
            staged_copy.hint("rebalance", "business_date")
            .sortWithinPartitions("business_date", "id")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **ORDER_WRITE_OPTIONS)
            .partitionBy("business_date")
            .parquet(table_path)
        )


def upsert_orders(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Upsert the staged rows into a working copy of the order table and return each order with its ``merge_action``."""
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    merge_staged_orders(
        spark, f"{data_dir}/staged_order.parquet", table_path, work_dir, zone
    )

    orders = (
        spark.read.schema(STORED_ORDER_SCHEMA).parquet(table_path).select(*ORDER.names)
    )
    changes = spark.read.parquet(f"{work_dir}/changes").select("id", "merge_action")
    return orders.join(changes, "id", "left").fillna({"merge_action": "KEPT"})


def delete_merchant_orders(
    spark: SparkSession, table_path: str, merchants: Sequence[str]
) -> None:
    """Delete all orders for the given merchants, rewriting only the affected partitions."""
    finish_interrupted_rewrite(spark, table_path, "business_date")
    stored = read_validated(spark, table_path, STORED_ORDER_SCHEMA)
    is_deleted = F.col("merchant_id").isin(list(merchants))

    dates = [
        row.business_date
        for row in stored.where(is_deleted).select("business_date").distinct().collect()
    ]
    remaining = stored.where(F.col("business_date").isin(dates) & ~is_deleted)
    with staged_rewrite(remaining, table_path, "business_date", dates) as staged_copy:
        (
            staged_copy.hint("rebalance", "business_date")
            .sortWithinPartitions("business_date", "id")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **ORDER_WRITE_OPTIONS)
            .partitionBy("business_date")
            .parquet(table_path)
        )


def delete_merchants(
    spark: SparkSession,
    data_dir: str,
    merchants: Sequence[str] = TEST_MERCHANTS,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Delete the given merchants from a working copy of the order table and return the remaining orders."""
    table_path = f"{new_work_dir(spark)}/orders"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    delete_merchant_orders(spark, table_path, merchants)
    return (
        spark.read.schema(STORED_ORDER_SCHEMA)
        .parquet(table_path)
        .select(*ORDER.names, "business_date")
    )


def order_number_index(
    spark: SparkSession,
    data_dir: str,
    merchants: Sequence[str] = TEST_MERCHANTS,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Append the staged rows to a working copy of the table, delete the given merchants, and return the index rows."""
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    append_staged_orders(
        spark, f"{data_dir}/staged_order.parquet", table_path, work_dir, zone
    )
    delete_merchant_orders(spark, table_path, merchants)
    return ORDER_NUMBER_INDEX.entries(spark, table_path)


def compact_orders(
    spark: SparkSession, table_path: str, file_megabytes: int = 256
) -> DataFrame:
    """Compact the partitions that small appends have left with more files than the target file size requires.

    The old files are replaced only after the staged copy is verified by row count and checksum. Returns control totals
    for every partition of the compacted table, including its file count before and after.
    """
    ensure_checkpoint_dir(spark)
    finish_interrupted_rewrite(spark, table_path, "business_date")
    stored = read_validated(spark, table_path, STORED_ORDER_SCHEMA)

    file_counts = (
        stored.select("business_date", "_metadata.file_name", "_metadata.file_size")
        .distinct()
        .groupBy("business_date")
        .agg(
            F.count("*").alias("files_before"),
            F.ceil(F.sum("file_size") / (file_megabytes * 2**20)).alias("files_wanted"),
        )
        .checkpoint()
    )
    fragmented = file_counts.where(
        F.col("files_before") > F.col("files_wanted")
    ).collect()
    dates = [row.business_date for row in fragmented]
    original_rows = stored.where(F.col("business_date").isin(dates))

    def verify_checksum(copied_rows: DataFrame) -> None:
        checksum_aggs = [
            F.count("*"),
            F.sum(F.xxhash64(*STORED_ORDER_SCHEMA.names).cast("decimal(38,0)")),
        ]
        if (
            copied_rows.agg(*checksum_aggs).first()
            != original_rows.agg(*checksum_aggs).first()
        ):
            raise RuntimeError(
                f"{table_path}: the copy differs from the stored rows, which are left as they were"
            )

    if fragmented:
        with staged_rewrite(
            original_rows, table_path, "business_date", dates, verify_checksum, ()
        ) as staged_copy:
            # file_counts has one row per date, so it is small enough to broadcast.
            file_bucket = F.pmod(F.xxhash64("id"), F.col("files_wanted"))
            (
                staged_copy.join(F.broadcast(file_counts), "business_date")
                .repartition(
                    sum(row.files_wanted for row in fragmented),
                    "business_date",
                    file_bucket,
                )
                .select(*STORED_ORDER_SCHEMA.names)
                .sortWithinPartitions("business_date", "id")
                .write.mode("overwrite")
                .options(partitionOverwriteMode="dynamic", **ORDER_WRITE_OPTIONS)
                .partitionBy("business_date")
                .parquet(table_path)
            )

    compacted = spark.read.schema(STORED_ORDER_SCHEMA).parquet(table_path)
    return (
        compacted.groupBy("business_date")
        .agg(
            F.count("*").alias("order_count"),
            F.count("channel_ref").alias("ref_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.max("updated_at").alias("last_updated_at"),
            F.count_distinct("_metadata.file_name").alias("files"),
        )
        .join(file_counts, "business_date")
        .withColumn("files_after", F.col("files"))
        .drop("files", "files_wanted")
    )
