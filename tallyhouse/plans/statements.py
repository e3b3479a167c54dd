"""Load the channel's raw statement files, upsert them into the statement table and restate the affected dates.

The channel reissues, corrects and supplements its statements, in CSV and JSON Lines. Invalid lines are quarantined with
an error code and never applied. Among the valid versions of a line, the latest delivery wins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain import BUSINESS_ZONE, CURRENCY_FORMAT, FINAL_STATUSES
from tallyhouse.functions.json_text import quote_numbers, with_parsed_json
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.plans.order_table import ConstraintError
from tallyhouse.plans.reconciliation import (
    REPORT_GROUP_COLUMNS,
    reconcile_days,
    restate_changed_days,
)
from tallyhouse.sources.files import UNIQUE_ATTEMPT_OPTIONS, ZSTD_OPTIONS
from tallyhouse.sources.indexes import LINE_REF_INDEX
from tallyhouse.sources.schemas import (
    DAILY_REPORT_SCHEMA,
    FEED_LINE_SCHEMA,
    STATEMENT_LINE_SCHEMA,
)
from tallyhouse.sources.storage import (
    ensure_checkpoint_dir,
    finish_interrupted_rewrite,
    new_work_dir,
    read_validated,
    staged_rewrite,
    list_partition_dates,
)

# Statement line fields, in CSV header order. All are read as strings and validated before casting.
STATEMENT_FIELDS = [
    "line_id",
    "channel_ref",
    "amount",
    "currency",
    "status",
    "statement_date",
]
RAW_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in STATEMENT_FIELDS)

# Require exactly six standard CSV fields. Spark's reader pads short lines, truncates long ones and allows stray quotes.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{5}}\z"


def import_statement_files(spark: SparkSession, files_dir: str, feed_path: str) -> None:
    """Import a directory of ``.csv`` and ``.jsonl`` statement files, optionally compressed, as a new feed of raw lines.

    A file's modification time is used as its delivery time. Lines are numbered by delivery time, file and position, so
    the later of two versions in the same file wins.
    """
    lines = spark.read.text(files_dir, lineSep="\n").select(
        F.regexp_replace("_metadata.file_name", r"\.(gz|bz2|zst)\z", "").alias(
            "file_name"
        ),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("raw_line"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place_in_block"),
    )
    sort_columns = ["delivered_at", "file_name", "file_block_start", "place_in_block"]
    feed = with_running_sums(lines, [], sort_columns, feed_id=F.lit(1))
    feed.select(*FEED_LINE_SCHEMA.names).write.parquet(feed_path)


def parse_statement_lines(feed: DataFrame) -> DataFrame:
    """Add the six typed fields and a ``problem`` error code. Invalid lines get null fields; headers are skipped."""
    line = F.col("line")
    lines = feed.withColumn("line", F.regexp_replace("raw_line", r"\r\z", "")).where(
        ~line.isin("", ",".join(STATEMENT_FIELDS))
    )

    is_json = F.col("file_name").endswith(".jsonl")
    csv_fields = F.when(
        line.rlike(CSV_LINE_PATTERN),
        F.from_csv(line, RAW_FIELDS_SCHEMA, {"escape": '"'}),
    )
    raw_fields = (
        with_parsed_json(
            lines.withColumn("quoted", F.when(is_json, quote_numbers(line))),
            F.col("quoted"),
            RAW_FIELDS_SCHEMA,
        )
        .withColumn("fields", F.when(is_json, F.col("json")).otherwise(csv_fields))
        .withColumns(
            {name: F.coalesce(f"fields.{name}", F.lit("")) for name in STATEMENT_FIELDS}
        )
    )

    date_text = F.col("statement_date")
    error_code = (
        F.when(F.col("fields").isNull(), "MALFORMED")
        .when(~F.col("line_id").rlike(r"\A[0-9]{1,18}\z"), "LINE_ID")
        .when(~F.col("amount").rlike(r"\A-?[0-9]{1,15}(?:\.[0-9]{1,4})?\z"), "AMOUNT")
        .when(~F.col("currency").rlike(CURRENCY_FORMAT), "CURRENCY")
        .when(~F.col("status").isin(FINAL_STATUSES), "STATUS")
        .when(
            ~date_text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
            | date_text.try_cast("date").isNull(),
            "DATE",
        )
    )
    is_valid = F.col("problem").isNull()
    typed_columns = [
        F.when(
            is_valid & (F.col(name) != ""),
            F.col(name).try_cast(STATEMENT_LINE_SCHEMA[name].dataType),
        ).alias(name)
        for name in STATEMENT_FIELDS
    ]
    return raw_fields.withColumn("problem", error_code).select(
        *FEED_LINE_SCHEMA.names, *typed_columns, "problem"
    )


def load_statement_feed(spark: SparkSession, feed_path: str, output_dir: str) -> None:
    """Write valid lines to ``lines``, partitioned by date, and invalid ones to ``bad_lines`` with their error code."""
    feed = read_validated(spark, feed_path, FEED_LINE_SCHEMA)
    parsed = parse_statement_lines(feed).persist()

    invalid_lines = parsed.where(F.col("problem").isNotNull()).select(
        *FEED_LINE_SCHEMA.names, "problem"
    )
    invalid_lines.hint("rebalance").write.mode("overwrite").parquet(
        f"{output_dir}/bad_lines"
    )
    (
        parsed.where(F.col("problem").isNull())
        .select("feed_id", *STATEMENT_LINE_SCHEMA.names)
        .hint("rebalance", "statement_date")
        .write.mode("overwrite")
        .partitionBy("statement_date")
        .parquet(f"{output_dir}/lines")
    )
    parsed.unpersist()


def read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw statement feed and return every line with either its typed values or its error code."""
    work_dir = new_work_dir(spark)
    load_statement_feed(spark, f"{data_dir}/statement_feed.parquet", work_dir)

    valid_lines = spark.read.schema(
        f"feed_id bigint, {STATEMENT_LINE_SCHEMA.toDDL()}"
    ).parquet(f"{work_dir}/lines")
    invalid_lines = spark.read.schema("feed_id bigint, problem string").parquet(
        f"{work_dir}/bad_lines"
    )
    return valid_lines.unionByName(invalid_lines, allowMissingColumns=True).select(
        "feed_id", *STATEMENT_FIELDS, "problem"
    )


def create_statement_table(
    spark: SparkSession, export_path: str, statement_path: str
) -> None:
    """Create the statement table from an export, partitioned by statement date.

    Reruns are idempotent. If the table contains a line that is missing from the export or differs from it, raise
    ``ConstraintError`` and leave the table unchanged.
    """
    export = read_validated(spark, export_path, STATEMENT_LINE_SCHEMA).select(
        *STATEMENT_LINE_SCHEMA.names
    )
    finish_interrupted_rewrite(spark, statement_path, "statement_date")
    if list_partition_dates(spark, statement_path, "statement_date"):
        existing = read_validated(spark, statement_path, STATEMENT_LINE_SCHEMA).select(
            *STATEMENT_LINE_SCHEMA.names
        )
        if conflict := existing.subtract(export).first():
            raise ConstraintError(
                f"{statement_path} is in use: its line {conflict.line_id} is not among those given"
            )

    LINE_REF_INDEX.discard(spark, statement_path)
    (
        export.hint("rebalance", "statement_date")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **ZSTD_OPTIONS)
        .partitionBy("statement_date")
        .parquet(statement_path)
    )


def merge_statement_feed(
    spark: SparkSession, feed_path: str, statement_path: str, output_dir: str
) -> None:
    """Upsert the feed's valid lines into the statement table, and write invalid ones to ``bad_lines``.

    Inserts and updates are appended to the ``changes`` log with their old and new dates, and only those partitions are
    rewritten. The existing line wins ties on delivery time, so reloading the same files is idempotent.
    """
    ensure_checkpoint_dir(spark)
    feed = read_validated(spark, feed_path, FEED_LINE_SCHEMA)
    finish_interrupted_rewrite(spark, statement_path, "statement_date")
    existing = read_validated(spark, statement_path, STATEMENT_LINE_SCHEMA)
    parsed = parse_statement_lines(feed).persist()

    invalid_lines = parsed.where(F.col("problem").isNotNull()).select(
        *FEED_LINE_SCHEMA.names, "problem"
    )
    invalid_lines.hint("rebalance").write.mode("overwrite").parquet(
        f"{output_dir}/bad_lines"
    )

    is_new = F.col("old").isNull()
    changes = (
        parsed.where(F.col("problem").isNull())
        .groupBy("line_id")
        .agg(
            F.max_by(
                F.struct(*STATEMENT_LINE_SCHEMA.names),
                F.struct("delivered_at", "feed_id"),
            ).alias("latest")
        )
        .join(
            existing.select(
                "line_id", F.struct("statement_date", "delivered_at").alias("old")
            ),
            "line_id",
            "left",
        )
        .where(is_new | (F.col("latest.delivered_at") > F.col("old.delivered_at")))
        .select(
            "latest.*",
            F.col("old.statement_date").alias("old_date"),
            F.when(is_new, "INSERTED").otherwise("REPLACED").alias("merge_action"),
        )
        .checkpoint()
    )
    parsed.unpersist()

    change_log = changes.select("line_id", "merge_action", "old_date", "statement_date")
    change_log.write.mode("append").options(**UNIQUE_ATTEMPT_OPTIONS).parquet(
        f"{output_dir}/changes"
    )

    affected_dates_df = (
        changes.select(F.explode(F.array("old_date", "statement_date")))
        .dropna()
        .distinct()
    )
    affected_dates = [row[0] for row in affected_dates_df.collect()]
    merged = (
        existing.where(F.col("statement_date").isin(affected_dates))
        .join(changes, "line_id", "left_anti")
        .unionByName(changes.select(*STATEMENT_LINE_SCHEMA.names))
    )
    with staged_rewrite(
        merged, statement_path, "statement_date", affected_dates
    ) as staged:
        (
            staged.hint("rebalance", "statement_date")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **ZSTD_OPTIONS)
            .partitionBy("statement_date")
            .parquet(statement_path)
        )


def merge_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a working copy of the statement table and return each line with its ``merge_action``."""
    work_dir = new_work_dir(spark)
    statement_path = f"{work_dir}/statement"
    create_statement_table(
        spark, f"{data_dir}/channel_statement.parquet", statement_path
    )
    merge_statement_feed(
        spark, f"{data_dir}/statement_feed.parquet", statement_path, work_dir
    )

    lines = (
        spark.read.schema(STATEMENT_LINE_SCHEMA)
        .parquet(statement_path)
        .select(*STATEMENT_LINE_SCHEMA.names)
    )
    changes = spark.read.parquet(f"{work_dir}/changes").select(
        "line_id", "merge_action"
    )
    return lines.join(changes, "line_id", "left").fillna({"merge_action": "KEPT"})


def merge_feed_and_restate(
    spark: SparkSession,
    feed_path: str,
    statement_path: str,
    orders_path: str,
    output_dir: str,
    zone: str,
) -> None:
    """Merge the feed into the statement table and recompute the reconciliation for the affected dates.

    If a line's date changed, both the old and the new date are restated.
    """
    merge_statement_feed(spark, feed_path, statement_path, f"{output_dir}/feed")
    restate_changed_days(
        spark,
        f"{output_dir}/feed/changes",
        orders_path,
        statement_path,
        output_dir,
        zone,
    )


def reconcile_statement_files(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Restate the daily report for the reissued statement files and return it with the previous item counts."""
    work_dir = new_work_dir(spark)
    orders_path = f"{data_dir}/payment_order.parquet"
    statement_path = f"{work_dir}/statement"
    create_statement_table(
        spark, f"{data_dir}/channel_statement.parquet", statement_path
    )
    reconcile_days(
        spark, orders_path, f"{data_dir}/channel_statement.parquet", work_dir, zone
    )

    # Checkpoint the previous report because its files are about to be overwritten.
    previous = spark.read.schema(DAILY_REPORT_SCHEMA).parquet(f"{work_dir}/report")
    previous = previous.select(
        *REPORT_GROUP_COLUMNS, F.col("item_count").alias("previous_count")
    ).checkpoint()

    merge_feed_and_restate(
        spark,
        f"{data_dir}/statement_feed.parquet",
        statement_path,
        orders_path,
        work_dir,
        zone,
    )
    restated = spark.read.schema(DAILY_REPORT_SCHEMA).parquet(f"{work_dir}/report")

    # The union and groupBy act as a null-safe full outer join, so null currencies match.
    return (
        previous.unionByName(restated, allowMissingColumns=True)
        .groupBy(*REPORT_GROUP_COLUMNS)
        .agg(
            F.zeroifnull(F.sum("previous_count")).alias("previous_count"),
            F.zeroifnull(F.sum("item_count")).alias("item_count"),
            F.sum("local_total").alias("local_total"),
            F.sum("channel_total").alias("channel_total"),
            F.sum("difference").alias("difference"),
        )
    )
