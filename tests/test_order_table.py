"""Tests for the stored order table: schema, business dates, idempotent writes and recovery from interruptions."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import order_table
from tallyhouse.plans.order_audits import (
    business_day_totals,
    charge_audit,
    total_charged,
    with_business_date,
)
from tallyhouse.plans.reconciliation import close_due_days
from tallyhouse.sources import storage
from tallyhouse.sources.schemas import ORDER, STORED_ORDER_SCHEMA
from tallyhouse.sources.storage import SchemaDriftError, staged_rewrite
from tests.support import (
    TIME_ZONE,
    timestamp_at,
    date_at,
    order,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

ORDERS = [
    order(1),
    order(2, merchant_id="M-2"),
    order(3, merchant_id="M-2", created_at=timestamp_at(days=1)),
    order(4, merchant_id="M-2 ", created_at=timestamp_at(days=2)),
]


@pytest.fixture
def table(spark, tmp_path):
    export_path = write_rows(tmp_path / "export", "payment_order", ORDERS)
    order_table.create_order_table(spark, export_path, f"{tmp_path}/orders", TIME_ZONE)
    return tmp_path / "orders"


def read_stored_orders(spark, table, *columns):
    return collect_sorted_rows(
        spark.read.schema(STORED_ORDER_SCHEMA).parquet(str(table)), *columns
    )


def test_schema_has_expected_column_order_and_decimal_amount(spark, table):
    assert spark.read.parquet(str(table)).dtypes[:9] == [
        ("id", "bigint"),
        ("order_no", "string"),
        ("merchant_id", "string"),
        ("amount", "decimal(19,4)"),
        ("currency", "string"),
        ("status", "string"),
        ("channel_ref", "string"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ]


def test_create_order_table_is_idempotent(spark, table, tmp_path):
    order_table.create_order_table(spark, f"{tmp_path}/export", str(table), TIME_ZONE)
    assert read_stored_orders(spark, table, "id") == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize(
    "row, problem",
    [
        (order(1, order_no="PO_9"), "id:REPEATED"),
        (order(9, order_no="PO_1"), "order_no:REPEATED"),
        (order(9, "-1"), "amount:CHECK"),
        (order(9, status="DONE"), "status:CHECK"),
        (order(9, currency=None), "currency:NOT_NULL"),
    ],
)
def test_initial_load_without_quarantine_fails_on_any_invalid_row(
    spark, tmp_path, row, problem
):
    export_path = write_rows(tmp_path / "export", "payment_order", [*ORDERS, row])
    with pytest.raises(order_table.ConstraintError, match=problem):
        order_table.create_order_table(
            spark, export_path, f"{tmp_path}/orders", TIME_ZONE
        )
    assert not (tmp_path / "orders").exists()


def test_checked_first_load_rejects_all_conflicting_rows(spark, tmp_path):
    staged = [
        order(1),
        order(1),
        order(1, "0"),
        order(2),
        order(2, "11", order_no="PO_x"),
        order(3, order_no="PO_x"),
    ]
    loaded_df = order_table.checked_first_load(
        spark, write_tables(tmp_path, staged_order=staged)
    )
    assert collect_sorted_rows(
        loaded_df, "id", "amount", "copies", "outcome", "business_date"
    ) == [
        (1, 0, 1, "INVALID", None),
        (1, 10, 2, "LOADED", date_at()),
        (2, 10, 1, "DUPLICATE_ID", None),
        (2, 11, 1, "DUPLICATE_ID", None),
        (3, 10, 1, "DUPLICATE_ORDER_NO", None),
    ]


@pytest.mark.parametrize(
    "export",
    [ORDERS[1:], [order(1, status="INIT"), *ORDERS[1:]]],
    ids=["later", "updated"],
)
def test_initial_load_does_not_overwrite_existing_orders(
    spark, table, tmp_path, export
):
    files_before = set(table.rglob("*"))
    with pytest.raises(order_table.ConstraintError, match="its order 1 is not among"):
        order_table.create_order_table(
            spark,
            write_rows(tmp_path / "old", "payment_order", export),
            str(table),
            TIME_ZONE,
        )
    assert set(table.rglob("*")) == files_before


def test_lookup_matches_exactly_and_supports_bloom_filter(spark, table, capsys):
    results = {
        order_no: order_table.find_order(spark, str(table), order_no)
        for order_no in ("PO_3", "po_3", "PO_3 ", None)
    }
    assert [
        collect_sorted_rows(result_df, "id", "business_date")
        for result_df in results.values()
    ] == [[(3, date_at(1))], [], [], []]

    results["PO_3"].explain("formatted")
    assert "EqualTo(order_no,PO_3)" in capsys.readouterr().out
    path = spark._jvm.org.apache.hadoop.fs.Path(str(next(table.glob("*/*.parquet"))))
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), path
    )
    assert footer.getBlocks()[0].getColumns()[1].getBloomFilterOffset() > 0


@pytest.mark.parametrize(
    "drift, message, footers_on_driver",
    [
        (lambda df: df.drop("channel_ref"), "channel_ref is missing", 0),
        (lambda df: df.withColumnRenamed("amount", "sum"), "amount is missing", 500),
        (
            lambda df: df.withColumn("amount", F.col("amount").cast("double")),
            "amount is double",
            500,
        ),
        (
            lambda df: df.select("order_no", *df.drop("order_no").columns),
            "id is out of order",
            500,
        ),
    ],
)
def test_schema_drift_in_single_file_fails_all_readers(
    spark, table, monkeypatch, drift, message, footers_on_driver
):
    monkeypatch.setattr(storage, "FOOTERS_ON_DRIVER", footers_on_driver)
    last_partition = f"{table}/business_date={date_at(2)}"
    drift(spark.read.parquet(last_partition)).write.mode("append").parquet(
        last_partition
    )
    statement_path = write_rows(table.parent / "statement", "channel_statement", [])

    with pytest.raises(SchemaDriftError, match=message):
        order_table.load_business_day(spark, str(table), date_at(2))
    with pytest.raises(SchemaDriftError, match=message):
        order_table.create_order_table(
            spark, str(table), f"{table.parent}/copy", TIME_ZONE
        )
    with pytest.raises(SchemaDriftError, match=message):
        close_due_days(spark, str(table), statement_path, str(table.parent), TIME_ZONE)


@pytest.mark.parametrize(
    "drift, message",
    [
        (lambda df: df.drop("status"), "status is missing"),
        (
            lambda df: df.withColumnRenamed("order_no", "ORDER_NO"),
            "order_no is missing",
        ),
        (
            lambda df: df.withColumn("amount", F.col("amount").cast("double")),
            "amount is double",
        ),
        (
            lambda df: df.select(*ORDER.names[:7], "updated_at", "created_at"),
            "created_at is out of order",
        ),
    ],
)
def test_schema_drift_fails_and_names_the_column(spark, tmp_path, drift, message):
    orders_df = spark.read.parquet(
        write_rows(tmp_path / "export", "payment_order", ORDERS)
    )
    drift(orders_df).write.parquet(f"{tmp_path}/payment_order.parquet")
    with pytest.raises(SchemaDriftError, match=message):
        order_table.scan_orders(spark, str(tmp_path))


def test_detects_column_missing_from_single_file(spark, tmp_path):
    export_path = tmp_path / "payment_order.parquet"
    valid_table = pq.read_table(
        write_rows(export_path / "a.parquet", "payment_order", ORDERS)
    )
    pq.write_table(valid_table.drop_columns("currency"), export_path / "b.parquet")
    with pytest.raises(SchemaDriftError, match="currency is missing"):
        order_table.scan_orders(spark, str(tmp_path))


def test_table_with_schema_drift_is_not_rewritten(spark, table, tmp_path):
    drifted_df = spark.read.parquet(str(table)).withColumnRenamed("channel_ref", "ref")
    drifted_df.write.partitionBy("business_date").parquet(f"{tmp_path}/drifted")
    with pytest.raises(SchemaDriftError, match="channel_ref is missing"):
        order_table.delete_merchant_orders(spark, f"{tmp_path}/drifted", ["M-2"])


def test_business_days_follow_daylight_saving(spark, tmp_path):
    expected_dates = {
        "2024-03-10T04:59:59.999999Z": date(2024, 3, 9),
        "2024-03-10T05:00:00Z": date(2024, 3, 10),
        "2024-03-11T03:59:59.999999Z": date(2024, 3, 10),
        "2024-03-11T04:00:00Z": date(2024, 3, 11),
        "2024-11-04T04:59:59.999999Z": date(2024, 11, 3),
    }
    orders = [
        order(number, created_at=datetime.fromisoformat(timestamp))
        for number, timestamp in enumerate(expected_dates)
    ]
    data_dir = write_tables(tmp_path, payment_order=orders)

    assert collect_sorted_rows(
        with_business_date(spark, data_dir), "id", "business_date"
    ) == list(enumerate(expected_dates.values()))
    day_bounds = collect_sorted_rows(
        business_day_totals(spark, data_dir), "day_start", "day_end"
    )
    assert [(end - start).total_seconds() / 3600 for start, end in day_bounds] == [
        24,
        23,
        24,
        25,
    ]


def test_merchant_audit_returns_row_even_without_orders(spark, tmp_path):
    data_dir = write_tables(tmp_path, payment_order=ORDERS)

    assert collect_sorted_rows(
        charge_audit(spark, data_dir, by=[], merchants=["M-2"])
    ) == [(2, 2, 20, timestamp_at(), timestamp_at(days=1))]
    assert collect_sorted_rows(
        charge_audit(spark, data_dir, by=[], merchants=["M-3"])
    ) == [(0, 0, None, None, None)]
    assert ("M-3", None, 0) in collect_sorted_rows(
        total_charged(spark, data_dir, expected=["M-3"])
    )


def test_load_business_day_prunes_other_partitions(spark, table):
    # Deliberately corrupt a file in another partition so that reading it would fail.
    next(table.glob(f"business_date={date_at(1)}/*.parquet")).write_text("not Parquet")
    assert collect_sorted_rows(
        order_table.load_business_day(spark, str(table), date_at()), "id"
    ) == [(1,), (2,)]


def test_append_records_rejection_reasons_and_is_idempotent(spark, table, tmp_path):
    staged = [
        order(5),
        order(5),
        order(6, "0"),
        order(1),
        order(7, order_no="PO_2"),
        order(8),
        order(8, "11"),
    ]
    staged_path = write_rows(tmp_path / "staged", "staged_order", staged)

    order_table.append_staged_orders(
        spark, staged_path, str(table), str(tmp_path), TIME_ZONE
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/refused"), "id", "reason"
    ) == [
        (1, "id:ALREADY_STORED"),
        (6, "amount:CHECK"),
        (7, "order_no:ALREADY_STORED"),
        (8, "id:REPEATED"),
        (8, "id:REPEATED"),
    ]

    order_table.append_staged_orders(
        spark, staged_path, str(table), str(tmp_path), TIME_ZONE
    )
    assert read_stored_orders(spark, table, "id") == [(1,), (2,), (3,), (4,), (5,)]


def test_interrupted_upsert_recovers_on_rerun(spark, table, tmp_path, stop_at_write):
    staged = [
        order(1, status="FAILED", updated_at=timestamp_at(5)),
        order(2, "99", merchant_id="M-2", updated_at=timestamp_at(5)),
        order(5, status="INIT"),
        order(6, order_no="PO_1"),
        order(7),
        order(7, status="INIT"),
        order(8, currency=None),
    ]
    staged_path = write_rows(tmp_path / "staged", "staged_order", staged)
    stop_at_write(
        "/orders", damage=lambda: shutil.rmtree(table / f"business_date={date_at()}")
    )
    with pytest.raises(InterruptedError):
        order_table.merge_staged_orders(
            spark, staged_path, str(table), str(tmp_path), TIME_ZONE
        )

    order_table.merge_staged_orders(
        spark, staged_path, str(table), str(tmp_path), TIME_ZONE
    )

    expected_statuses = [
        (1, "FAILED"),
        (2, "SUCCESS"),
        (3, "SUCCESS"),
        (4, "SUCCESS"),
        (5, "INIT"),
    ]
    assert read_stored_orders(spark, table, "id", "status") == expected_statuses
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/refused"), "id", "reason"
    ) == [
        (2, "IMMUTABLE_CHANGE"),
        (6, "ORDER_NO_TAKEN"),
        (7, "TIED_VERSIONS"),
        (7, "TIED_VERSIONS"),
        (8, "currency:NOT_NULL"),
    ]


def test_delete_can_empty_a_partition_and_skips_unaffected_partitions(spark, table):
    unaffected_files = set(table.glob(f"business_date={date_at(2)}/*"))
    for _ in range(2):
        order_table.delete_merchant_orders(spark, str(table), ["M-2", "M-unknown"])
        assert read_stored_orders(spark, table, "id") == [(1,), (4,)]
    assert set(table.glob(f"business_date={date_at(2)}/*")) == unaffected_files
    assert not list(table.glob("_staging/*"))


def test_interrupted_delete_recovers_without_losing_other_orders(
    spark, table, stop_at_write
):
    stop_at_write(
        "/orders", damage=lambda: shutil.rmtree(table / f"business_date={date_at()}")
    )
    with pytest.raises(InterruptedError):
        order_table.delete_merchant_orders(spark, str(table), ["M-2"])

    order_table.delete_merchant_orders(spark, str(table), ["M-2"])
    assert read_stored_orders(spark, table, "id") == [(1,), (4,)]
    assert not list(table.glob("_staging/**/*.parquet"))

    # The completed rewrite must not be applied again on top of later changes.
    order_table.delete_merchant_orders(spark, str(table), ["M-1"])
    order_table.delete_merchant_orders(spark, str(table), [])
    assert read_stored_orders(spark, table, "id") == [(4,)]


@pytest.fixture
def fragmented_table(spark, table):
    orders_df = spark.read.parquet(str(table)).where(
        F.col("business_date") == date_at()
    )
    orders_df.withColumn("id", -F.col("id")).write.mode("append").partitionBy(
        "business_date"
    ).parquet(str(table))
    return table


def test_compaction_leaves_one_file_per_partition_sorted_by_id(spark, fragmented_table):
    rows_before = read_stored_orders(spark, fragmented_table)
    report_df = order_table.compact_orders(spark, str(fragmented_table))

    partition_stats = collect_sorted_rows(
        report_df, "business_date", "order_count", "files_before", "files_after"
    )
    assert partition_stats == [
        (date_at(), 4, 2, 1),
        (date_at(1), 1, 1, 1),
        (date_at(2), 1, 1, 1),
    ]
    assert read_stored_orders(spark, fragmented_table) == rows_before
    [compacted_file] = fragmented_table.glob(f"business_date={date_at()}/*.parquet")
    assert pq.read_table(compacted_file)["id"].to_pylist() == [-2, -1, 1, 2]


def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, fragmented_table, stop_at_write
):
    rows_before = read_stored_orders(spark, fragmented_table)
    stop_at_write(
        "/orders",
        damage=next(
            fragmented_table.glob(f"business_date={date_at()}/*.parquet")
        ).unlink,
    )
    with pytest.raises(InterruptedError):
        order_table.compact_orders(spark, str(fragmented_table))

    order_table.compact_orders(spark, str(fragmented_table))
    assert read_stored_orders(spark, fragmented_table) == rows_before
    [compacted_file] = fragmented_table.glob(f"business_date={date_at()}/*.parquet")
    assert pq.read_table(compacted_file)["id"].to_pylist() == [-2, -1, 1, 2]


def test_compaction_keeps_original_files_if_staged_copy_differs(
    spark, fragmented_table, monkeypatch
):
    def stage_corrupted_rows(df, *args):
        return staged_rewrite(df.withColumn("status", F.lit("INIT")), *args)

    rows_before = read_stored_orders(spark, fragmented_table)
    monkeypatch.setattr(order_table, "staged_rewrite", stage_corrupted_rows)
    with pytest.raises(RuntimeError, match="the copy differs"):
        order_table.compact_orders(spark, str(fragmented_table))

    monkeypatch.undo()
    order_table.compact_orders(spark, str(fragmented_table))
    assert read_stored_orders(spark, fragmented_table) == rows_before
