"""Nightly settlement job: ingest requests, apply callbacks, load statement files, reconcile and publish.

Each run has an ID (``night``) derived from its input files and its own directory under ``nights``. Every stage writes
its quarantined records there, followed by a completion marker. An interrupted run therefore resumes at its unfinished
stage, and rerunning a completed one is a no-op. The items and report are validated and then published by writing one
final marker.

Reconciliation is incremental: only the dates that any job has written since the last published run, and their
neighbouring dates, are recomputed. Items for all other dates stay in the directory of the run that last computed them.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.domain import BUSINESS_ZONE
from tallyhouse.functions.payments import DEFAULT_SECRET
from tallyhouse.operators.screens import sparse_join
from tallyhouse.plans.intake import resume_intake, take_in_requests
from tallyhouse.plans.lifecycle import merge_status_events
from tallyhouse.plans.order_table import create_order_table
from tallyhouse.plans.reconciliation import (
    REPORT_GROUP_COLUMNS,
    match_items,
    pair_across_midnight,
)
from tallyhouse.plans.statements import create_statement_table, merge_statement_feed
from tallyhouse.sources.files import ZSTD_OPTIONS, CompletionMarker, resolve_hadoop_path
from tallyhouse.sources.schemas import (
    FEED_LINE_SCHEMA,
    LEDGER_RECORD_SCHEMA,
    MONEY_TOTAL_TYPE,
    NIGHTLY_ITEM_SCHEMA,
    REQUEST,
    STATEMENT_LINE_SCHEMA,
    STATUS_EVENT_SCHEMA,
    STORED_ORDER_SCHEMA,
)
from tallyhouse.sources.storage import (
    validate_schema,
    compute_partition_versions,
    finish_interrupted_rewrite,
    new_work_dir,
    read_validated,
    exclude_dates,
)

log = logging.getLogger(__name__)

NIGHTLY_REPORT_SCHEMA = """local_currency string, channel_currency string, result string, item_count bigint, new_orders bigint,
    advanced_orders bigint, local_total decimal(38,4), channel_total decimal(38,4), business_date date"""

# An order can pair with a statement line on an adjacent date, unless a competing match one day further away takes
# precedence. A date's items therefore depend on the rows of this many days before and after it.
PAIRING_WINDOW_DAYS = 2


class UnbalancedReportError(RuntimeError):
    """Raised when a report's order counts, line counts or amounts do not match the stored tables."""


def settle_night(
    spark: SparkSession,
    requests_path: str,
    events_path: str,
    feed_path: str,
    table_path: str,
    ledger_path: str,
    statement_path: str,
    output_dir: str,
    zone: str,
    restate_all: bool = False,
    *,
    secret: str,
) -> None:
    """Update the order, ledger and statement tables from the input files, and publish a reconciliation report.

    All input schemas are validated before anything is written. Rejected requests, callbacks and statement lines are
    quarantined with their reasons in the run's ``intake``, ``callbacks`` and ``feed`` directories. If the run fails,
    the previous report stays published. Use ``published_report`` and ``published_items`` to read the current output.
    Set ``restate_all`` to recompute every date after manually replacing a stored file under the same name.
    """
    for path, expected_schema in [
        (requests_path, REQUEST),
        (events_path, STATUS_EVENT_SCHEMA),
        (feed_path, FEED_LINE_SCHEMA),
    ]:
        validate_schema(spark, path, expected_schema)
    validate_schema(spark, statement_path, STATEMENT_LINE_SCHEMA)
    run_id = _compute_run_id(spark, [requests_path, events_path, feed_path])
    run_dir = f"{output_dir}/nights/{run_id}"

    def run_stage_once(stage: str, stage_fn: Callable[[], dict | None]) -> dict:
        marker = CompletionMarker(spark, f"{run_dir}/_stages/{stage}")
        if marker.read() is None:
            log.info("night %s: %s", run_id, stage)
            marker.write(stage_fn() or {})
        return marker.read()

    def recover_last_id() -> dict:
        return {"last_id": resume_intake(table_path, ledger_path, spark)}

    def ingest_requests() -> dict:
        take_in_requests(
            spark,
            requests_path,
            table_path,
            f"{run_dir}/intake",
            zone,
            ledger_path,
            secret=secret,
        )
        return recover_last_id()

    def build_report() -> dict:
        previous_run_id = None if restate_all else _get_published_run(spark, output_dir)
        return _write_report(
            spark,
            table_path,
            statement_path,
            output_dir,
            run_id,
            previous_run_id,
            new_ids,
        )

    new_ids = (
        run_stage_once("start", recover_last_id)["last_id"] + 1,
        run_stage_once("intake", ingest_requests)["last_id"],
    )
    run_stage_once(
        "callbacks",
        lambda: merge_status_events(
            spark, events_path, table_path, f"{run_dir}/callbacks"
        ),
    )
    run_stage_once(
        "feed",
        lambda: merge_statement_feed(
            spark, feed_path, statement_path, f"{run_dir}/feed"
        ),
    )
    run_stage_once("report", build_report)
    run_stage_once("publish", lambda: _publish(spark, output_dir, run_id))


def _compute_run_id(spark: SparkSession, paths: list[str]) -> str:
    """Hash the paths, sizes and modification times of the input files, without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.lower(F.lpad(F.hex(F.zeroifnull(digest)), 16, "0"))).first()[0]


def _write_report(
    spark: SparkSession,
    table_path: str,
    statement_path: str,
    output_dir: str,
    night: str,
    earlier: str | None,
    new_ids: tuple[int, int],
) -> dict:
    """Write ``items`` and ``report`` partitioned by business date, and validate the report against the full tables.

    Dates unaffected by changes since the ``earlier`` run reuse its report rows, and their items are not rewritten.
    Return the run manifest, which maps each date to its partition version (``versions``) and to the ID of the run
    that stores its items (``homes``).
    """
    finish_interrupted_rewrite(spark, table_path, "business_date")
    finish_interrupted_rewrite(spark, statement_path, "statement_date")
    orders = read_validated(spark, table_path, STORED_ORDER_SCHEMA)
    lines = read_validated(spark, statement_path, STATEMENT_LINE_SCHEMA)
    run_dir = f"{output_dir}/nights/{night}"
    versions = compute_partition_versions(orders.inputFiles() + lines.inputFiles())

    previous_manifest = _read_run_manifest(spark, output_dir, earlier)
    changed_dates = {
        day for day, _ in versions.items() ^ previous_manifest["versions"].items()
    }
    missing_dates = {
        day
        for day, item_run_id in previous_manifest["homes"].items()
        if not _path_exists(spark, _items_partition_path(output_dir, item_run_id, day))
    }
    restated_dates = _expand_to_pairing_window(changed_dates) | missing_dates
    reused_dates = versions.keys() - restated_dates
    pruned_dates = versions.keys() - _expand_to_pairing_window(restated_dates)
    log.info(
        "night %s: restating %d of %d dates",
        night,
        len(versions) - len(reused_dates),
        len(versions),
    )

    updated_ids = (
        spark.read.schema("id bigint")
        .parquet(f"{run_dir}/callbacks/changes")
        .distinct()
    )
    updated_ids = updated_ids.withColumn("has_moved", F.lit(True))
    flagged_orders = sparse_join(
        exclude_dates(orders, "business_date", pruned_dates),
        updated_ids,
        ["id"],
        "left",
    )
    items = _build_reconciliation_items(
        flagged_orders, exclude_dates(lines, "statement_date", pruned_dates)
    )
    _write_items(exclude_dates(items, "business_date", reused_dates), run_dir, new_ids)
    written_items = spark.read.schema(NIGHTLY_ITEM_SCHEMA).parquet(f"{run_dir}/items")
    report = written_items.groupBy(*REPORT_GROUP_COLUMNS).agg(
        F.count("*").alias("item_count"),
        F.count_if("is_new").alias("new_orders"),
        F.count_if("has_advanced").alias("advanced_orders"),
        F.sum(F.col("local_amount").cast(MONEY_TOTAL_TYPE)).alias("local_total"),
        F.sum(F.col("channel_amount").cast(MONEY_TOTAL_TYPE)).alias("channel_total"),
    )
    if reused_dates:
        reused_report = _read_run_report(spark, output_dir, earlier).where(
            F.col("business_date").isin(sorted(reused_dates))
        )
        report = report.unionByName(
            reused_report.withColumns(
                {"new_orders": F.lit(0), "advanced_orders": F.lit(0)}
            )
        )
    (
        report.repartition("business_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("business_date")
        .parquet(f"{run_dir}/report")
    )
    require_balanced(_read_run_report(spark, output_dir, night), orders, lines)

    run_id_by_date = {
        day: item_run_id
        for day, item_run_id in previous_manifest["homes"].items()
        if day in reused_dates
    }
    return {
        "versions": versions,
        "homes": run_id_by_date
        | dict.fromkeys(compute_partition_versions(written_items.inputFiles()), night),
    }


def _expand_to_pairing_window(days: Collection[str]) -> set[str]:
    offsets = range(-PAIRING_WINDOW_DAYS, PAIRING_WINDOW_DAYS + 1)
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in offsets
    }
    return {
        date.fromordinal(ordinal).isoformat()
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _build_reconciliation_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Match orders to lines, including across midnight, and add a ``NO_REF`` item per order without a channel ref."""
    no_ref_items = orders.where(F.col("channel_ref").isNull()).select(
        "business_date",
        F.col("id").alias("order_id"),
        *[
            F.col(name).alias(f"local_{name}")
            for name in ("amount", "currency", "status")
        ],
        F.lit("NO_REF").alias("result"),
        "has_moved",
    )
    items = match_items(
        orders, lines.withColumn("has_moved", F.lit(None).cast("boolean")), "has_moved"
    )
    return pair_across_midnight(items).unionByName(
        no_ref_items, allowMissingColumns=True
    )


def _write_items(items: DataFrame, run_dir: str, new_ids: tuple[int, int]) -> None:
    """Write the items partitioned by business date, flagging orders that this run created or moved to a new status."""
    is_new = F.col("order_id").between(*new_ids).eqNullSafe(True)
    (
        items.withColumns(
            {"is_new": is_new, "has_advanced": F.col("has_moved").isNotNull() & ~is_new}
        )
        .select(*NIGHTLY_ITEM_SCHEMA.names)
        .hint("rebalance", "business_date")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", **ZSTD_OPTIONS)
        .partitionBy("business_date")
        .parquet(f"{run_dir}/items")
    )


def require_balanced(report: DataFrame, orders: DataFrame, lines: DataFrame) -> None:
    """Raise unless the report's order counts, line counts and amounts match the tables in every currency."""

    def build_signed_entries(side: str, table: DataFrame) -> DataFrame:
        stored = table.select(
            "currency",
            F.lit(1).alias("count"),
            F.col("amount").cast(MONEY_TOTAL_TYPE).alias("money"),
        )
        reported = report.where(F.col(f"{side}_total").isNotNull())
        reported = reported.select(
            f"{side}_currency", -F.col("item_count"), -F.col(f"{side}_total")
        )
        return stored.union(reported).withColumn("side", F.lit(side))

    discrepancy = (
        build_signed_entries("local", orders)
        .unionByName(build_signed_entries("channel", lines))
        .groupBy("side", "currency")
        .agg(F.sum("count").alias("rows"), F.sum("money").alias("money"))
        .where((F.col("rows") != 0) | (F.col("money") != 0))
        .first()
    )
    if discrepancy:
        raise UnbalancedReportError(
            f"the report lacks {discrepancy.rows} {discrepancy.side} rows and {discrepancy.money} {discrepancy.currency}"
        )


def _list_published_versions(spark: SparkSession, output_dir: str) -> list[int]:
    fs, pattern = resolve_hadoop_path(spark, f"{output_dir}/published/[0-9]*")
    return sorted(int(entry.getPath().getName()) for entry in fs.globStatus(pattern))


def _publish(spark: SparkSession, output_dir: str, night: str) -> None:
    version = max(_list_published_versions(spark, output_dir), default=0) + 1
    CompletionMarker(spark, f"{output_dir}/published/{version}").write({"night": night})


def _get_published_run(spark: SparkSession, output_dir: str) -> str | None:
    """Return the run ID from the latest valid publish marker, or None if there is no such marker."""
    for version in reversed(_list_published_versions(spark, output_dir)):
        if payload := CompletionMarker(
            spark, f"{output_dir}/published/{version}"
        ).read():
            return payload["night"]
    return None


def _require_published_run(spark: SparkSession, output_dir: str) -> str:
    if not (run_id := _get_published_run(spark, output_dir)):
        raise FileNotFoundError(f"no night has been published in {output_dir}")
    return run_id


def _read_run_manifest(spark: SparkSession, output_dir: str, night: str | None) -> dict:
    """Read the manifest ``_write_report`` returned for a run. It is empty if the run is None or has been deleted."""
    manifest = (
        night
        and CompletionMarker(
            spark, f"{output_dir}/nights/{night}/_stages/report"
        ).read()
    )
    return manifest or {"versions": {}, "homes": {}}


def _items_partition_path(output_dir: str, night: str, day: str) -> str:
    return f"{output_dir}/nights/{night}/items/business_date={day}"


def _path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def _read_run_report(spark: SparkSession, output_dir: str, night: str) -> DataFrame:
    return spark.read.schema(NIGHTLY_REPORT_SCHEMA).parquet(
        f"{output_dir}/nights/{night}/report"
    )


def published_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the items of the latest published run. Every order and statement line appears exactly once."""
    run_id = _require_published_run(spark, output_dir)
    items = spark.read.schema(NIGHTLY_ITEM_SCHEMA).parquet(
        f"{output_dir}/nights/{run_id}/items"
    )
    run_id_by_date = _read_run_manifest(spark, output_dir, run_id)["homes"]
    if partition_paths := [
        _items_partition_path(output_dir, item_run_id, day)
        for day, item_run_id in run_id_by_date.items()
        if item_run_id != run_id
    ]:
        # Partitions from different runs have no common base path, so parse the date from the file path.
        data_schema = StructType(
            [field for field in NIGHTLY_ITEM_SCHEMA if field.name != "business_date"]
        )
        day = F.regexp_extract("_metadata.file_path", r"=([\d-]+)/[^/]+$", 1).cast(
            "date"
        )
        reused_items = (
            spark.read.schema(data_schema)
            .option("recursiveFileLookup", True)
            .parquet(*partition_paths)
        )
        reused_items = reused_items.withColumns(
            {"business_date": day, "is_new": F.lit(False), "has_advanced": F.lit(False)}
        )
        items = items.unionByName(reused_items)
    return items


def published_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest report: item counts, the run's new and advanced orders, and totals by date, currency and result."""
    report = _read_run_report(
        spark, output_dir, _require_published_run(spark, output_dir)
    )
    return report.select("business_date", *report.columns[:-1])


def nights_in_use(spark: SparkSession, output_dir: str) -> DataFrame:
    """List each run (``night``) the published report depends on, with its number of ``dates``. Other runs may expire."""
    run_id = _require_published_run(spark, output_dir)
    date_counts = Counter({run_id: 0})
    date_counts.update(_read_run_manifest(spark, output_dir, run_id)["homes"].values())
    return spark.createDataFrame(
        sorted(date_counts.items()), "night string, dates bigint"
    )


def nightly_settlement(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Run the job on working copies of the order, ledger and statement tables, and return the published report."""
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    ledger_path = f"{work_dir}/ledger"
    statement_path = f"{work_dir}/statement"
    create_order_table(spark, f"{data_dir}/payment_order.parquet", table_path, zone)
    ledger = read_validated(
        spark, f"{data_dir}/idempotency_record.parquet", LEDGER_RECORD_SCHEMA
    )
    ledger.write.options(**ZSTD_OPTIONS).parquet(ledger_path)
    create_statement_table(
        spark, f"{data_dir}/channel_statement.parquet", statement_path
    )

    input_paths = [
        f"{data_dir}/{name}.parquet"
        for name in ("payment_request", "status_event", "statement_feed")
    ]
    settle_night(
        spark,
        *input_paths,
        table_path,
        ledger_path,
        statement_path,
        work_dir,
        zone,
        secret=DEFAULT_SECRET,
    )
    return published_report(spark, work_dir)
