"""Test consistency and lookup cost of the order number, ledger key and channel ref indexes."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.plans import (
    idempotency,
    intake,
    lifecycle,
    order_table,
    reconciliation,
    ref_index,
    statements,
)
from tallyhouse.sources import indexes
from tallyhouse.sources.indexes import ORDER_NUMBER_INDEX, ORDER_REF_INDEX
from tallyhouse.sources.schemas import (
    ITEM_SCHEMA,
    LEDGER_RECORD_SCHEMA,
    STATEMENT_LINE_SCHEMA,
    STORED_ORDER_SCHEMA,
)
from tallyhouse.streaming import requests
from tests.support import (
    TEST_SECRET,
    TIME_ZONE,
    timestamp_at,
    date_at,
    make_status_event,
    make_feed_line,
    list_data_files,
    make_statement_line,
    order,
    make_request,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

ORDERS = [
    order(
        order_id,
        merchant_id=f"M-{order_id % 2}",
        created_at=timestamp_at(days=order_id % 3),
    )
    for order_id in range(1, 31)
]


def create_table(spark, base_dir, orders=ORDERS):
    export_path = write_rows(base_dir / "export", "payment_order", orders)
    order_table.create_order_table(spark, export_path, f"{base_dir}/orders", TIME_ZONE)
    return f"{base_dir}/orders"


def assert_order_index_matches_table(spark, table):
    orders_df = spark.read.schema(STORED_ORDER_SCHEMA).parquet(table)
    assert collect_sorted_rows(
        ORDER_NUMBER_INDEX.entries(spark, table)
    ) == collect_sorted_rows(orders_df, *ORDER_NUMBER_INDEX.columns)


def test_writes_append_to_order_number_index_and_rebuild_compacts_it(spark, tmp_path):
    table = create_table(spark, tmp_path)
    base_index_files = list_data_files(tmp_path / "orders/_indexes")

    order_table.delete_merchant_orders(spark, table, ["M-0"])
    append_rows = [
        order(40, order_no="PO_2", created_at=timestamp_at(days=9)),
        order(41, order_no="PO_1"),
        order(42, order_no=""),
    ]
    append_path = write_rows(tmp_path / "reused", "staged_order", append_rows)
    order_table.append_staged_orders(
        spark, append_path, table, str(tmp_path), TIME_ZONE
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/refused"), "id", "reason"
    ) == [(41, "order_no:ALREADY_STORED")]
    merge_rows = [
        order(43),
        order(44, order_no="PO_2"),
        {**ORDERS[0], "status": "FAILED", "updated_at": timestamp_at(days=5)},
    ]
    merge_path = write_rows(tmp_path / "merged", "staged_order", merge_rows)
    order_table.merge_staged_orders(spark, merge_path, table, str(tmp_path), TIME_ZONE)

    assert base_index_files < list_data_files(tmp_path / "orders/_indexes")
    assert_order_index_matches_table(spark, table)
    assert collect_sorted_rows(
        order_table.find_order(spark, table, "PO_2"), "id", "business_date"
    ) == [(40, date_at(9))]

    order_table.rebuild_order_indexes(spark, table)
    assert_order_index_matches_table(spark, table)
    assert spark.read.parquet(ORDER_NUMBER_INDEX.path(table)).count() == 18


@pytest.mark.parametrize(
    "has_written", [False, True], ids=["before the index", "just after it"]
)
def test_interrupted_index_update_is_recovered_before_lookup(
    spark, tmp_path, monkeypatch, has_written
):
    table = create_table(spark, tmp_path)
    original_add = indexes.Index.add

    def interrupt_add(*args, **kwargs):
        if has_written:
            original_add(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    def run_with_interruption(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(indexes.Index, "add", interrupt_add)
            job(spark, *args)

    staged_path = write_rows(
        tmp_path / "staged", "staged_order", [order(40, merchant_id="M-0")]
    )
    run_with_interruption(
        order_table.append_staged_orders, staged_path, table, str(tmp_path), TIME_ZONE
    )
    assert (
        order_table.find_order(spark, table, "PO_40", beside_writer=True).count()
        == has_written
    )
    assert order_table.find_order(spark, table, "PO_40").count() == 1

    run_with_interruption(order_table.delete_merchant_orders, table, ["M-0"])
    assert order_table.find_order(spark, table, "PO_40").count() == 0
    assert_order_index_matches_table(spark, table)


def test_lookup_builds_missing_index_and_prunes_to_one_bucket_and_partition(
    spark, tmp_path
):
    table = create_table(spark, tmp_path)
    shutil.rmtree(f"{table}/_indexes")
    assert order_table.find_order(spark, table, "PO_unknown").count() == 0
    [(bucket,)] = collect_sorted_rows(
        spark.read.parquet(ORDER_NUMBER_INDEX.path(table)).where("order_no = 'PO_7'"),
        "bucket",
    )

    # Deliberately corrupt the files that should be pruned, so reading any of them fails.
    for file in list_data_files(Path(table)):
        if file.parent.name not in (f"bucket={bucket}", f"business_date={date_at(1)}"):
            file.write_text("not Parquet")
    assert collect_sorted_rows(order_table.find_order(spark, table, "PO_7"), "id") == [
        (7,)
    ]


def list_active_index_files(index, spark, table):
    return index.entries(spark, table).inputFiles()


def test_change_files_are_compacted_separately_from_base_files_after_interruption(
    spark, tmp_path, monkeypatch, stop_at_write
):
    monkeypatch.setattr(indexes, "MIN_BUCKETS", 1)
    monkeypatch.setattr(indexes, "FILES_PER_BUCKET", 2)
    table = create_table(
        spark,
        tmp_path,
        [order(n, merchant_id=f"M-{min(n, 2)}") for n in range(1, 3_000)],
    )
    base_index_files = list_data_files(tmp_path / "orders/_indexes")

    def append_order(order_id, **overrides):
        staged_path = write_rows(
            tmp_path / f"staged-{order_id}",
            "staged_order",
            [order(order_id, **overrides)],
        )
        order_table.append_staged_orders(
            spark, staged_path, table, str(tmp_path), TIME_ZONE
        )

    append_order(5_000, merchant_id="M-1")
    stop_at_write("/_changes/1")
    with pytest.raises(InterruptedError):
        order_table.delete_merchant_orders(spark, table, ["M-1"])
    assert_order_index_matches_table(spark, table)

    append_order(5_001, order_no="PO_1", created_at=timestamp_at(days=4))
    [change_file] = [
        file
        for file in list_active_index_files(ORDER_NUMBER_INDEX, spark, table)
        if "/_changes/" in file
    ]
    assert collect_sorted_rows(
        spark.read.parquet(change_file), "order_no", "id", "sign"
    ) == [("PO_1", 1, -1), ("PO_1", 5_001, 1)]

    append_order(5_002)
    assert (
        base_index_files < list_data_files(tmp_path / "orders/_indexes")
        and len(list_active_index_files(ORDER_NUMBER_INDEX, spark, table)) == 2
    )
    assert_order_index_matches_table(spark, table)
    assert collect_sorted_rows(
        order_table.find_order(spark, table, "PO_1"), "id", "business_date"
    ) == [(5_001, date_at(4))]


def test_stream_into_empty_table_rebuckets_index_automatically(
    spark, tmp_path, monkeypatch
):
    for name, value in [
        ("MIN_BUCKETS", 1),
        ("ENTRIES_PER_BUCKET", 10),
        ("BYTES_PER_BUCKET", 1),
    ]:
        monkeypatch.setattr(indexes, name, value)
    for batch_id in range(2):
        request_rows = [
            make_request(request_id, seconds=request_id)
            for request_id in range(20 * batch_id, 20 * batch_id + 25)
        ]
        write_rows(
            tmp_path / f"inbox/{batch_id}.parquet", "payment_request", request_rows
        )
    table = f"{tmp_path}/orders"
    stream_args = f"{tmp_path}/inbox", table, str(tmp_path), TIME_ZONE
    requests.stream_orders(
        spark, *stream_args, batch_megabytes=0, secret=TEST_SECRET
    ).awaitTermination()

    assert collect_sorted_rows(spark.read.parquet(table), "id") == [
        (order_id,) for order_id in range(1, 46)
    ]
    assert ORDER_NUMBER_INDEX.layout(spark, table).read()["buckets"] > 2
    assert_order_index_matches_table(spark, table)


def test_lookup_during_rebuild_falls_back_to_table_scan(spark, tmp_path):
    table = create_table(spark, tmp_path)
    ORDER_NUMBER_INDEX.discard(spark, table)
    assert collect_sorted_rows(
        order_table.find_order(spark, table, "PO_7", beside_writer=True), "id"
    ) == [(7,)]
    assert ORDER_NUMBER_INDEX.layout(spark, table).read() is None


def test_intake_reads_only_partitions_written_since_last_start(spark, tmp_path):
    table = create_table(spark, tmp_path)
    assert intake.resume_intake(table, None, spark) == 30

    # Deliberately corrupt the files that should be pruned, so reading any of them fails.
    for file in list_data_files(Path(f"{table}/business_date={date_at(2)}")):
        file.write_text("not Parquet")
    assert intake.resume_intake(table, None, spark) == 30

    imported_rows = [{**order(77), "business_date": date_at(1)}]
    spark.createDataFrame(imported_rows, STORED_ORDER_SCHEMA).write.mode(
        "append"
    ).partitionBy("business_date").parquet(table)
    requests_path = write_rows(
        tmp_path / "requests", "payment_request", [make_request(1)]
    )
    intake.take_in_requests(
        spark, requests_path, table, str(tmp_path), TIME_ZONE, secret=TEST_SECRET
    )
    assert collect_sorted_rows(
        intake.read_orders_for_dates(spark, table, [date_at()]).where("request_id = 1"),
        "id",
    ) == [(78,)]
    assert intake.resume_intake(table, None, spark) == 78


@pytest.mark.parametrize("with_ledger", [False, True])
def test_order_number_collision_across_partitions_fails_batch_and_stream_even_on_restart(
    spark, tmp_path, with_ledger
):
    data_dir = write_tables(
        tmp_path, payment_request=[make_request(1, "key"), make_request(2)]
    )
    [(order_no,), _] = collect_sorted_rows(
        intake.assign_order_numbers(spark, data_dir, TEST_SECRET), "order_no"
    )
    table = create_table(
        spark, tmp_path, [order(1, order_no=order_no, created_at=timestamp_at(days=-2))]
    )
    write_rows(
        tmp_path / "inbox/0.parquet",
        "payment_request",
        [make_request(1, "key"), make_request(2)],
    )
    intake_args = (
        f"{tmp_path}/inbox",
        table,
        str(tmp_path),
        TIME_ZONE,
        f"{tmp_path}/ledger" if with_ledger else None,
    )

    with pytest.raises(order_table.ConstraintError, match="order_no:ALREADY_STORED"):
        intake.take_in_requests(spark, *intake_args, secret=TEST_SECRET)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="order_no:ALREADY_STORED"):
            requests.stream_orders(
                spark, *intake_args, secret=TEST_SECRET
            ).awaitTermination()
    assert spark.read.parquet(table).count() == 1


def write_ledger_keys(spark, ledger, key_range, mode="append"):
    keys_df = spark.range(key_range.start, key_range.stop).select(
        F.concat(F.lit("key-"), "id").alias("idempotency_key")
    )
    empty_df = spark.createDataFrame([], LEDGER_RECORD_SCHEMA).limit(0)
    empty_df.unionByName(keys_df, allowMissingColumns=True).write.mode(mode).parquet(
        ledger
    )


def find_unused_keys(spark, ledger, *keys):
    return idempotency.exclude_used_keys(
        spark.tvf.explode(F.lit(list(keys))).toDF("idempotency_key"), ledger
    )


def test_small_batch_scan_size_stays_bounded_as_ledger_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexes, "ENTRIES_PER_BUCKET", 500)
    for name, size in [("young", 4_000), ("old", 40_000)]:
        write_ledger_keys(spark, f"{tmp_path}/{name}", range(size))
        unused_keys_df = find_unused_keys(spark, f"{tmp_path}/{name}", "key-7", "KEY-7")

        assert collect_sorted_rows(unused_keys_df) == [("KEY-7",)]
        assert all("/_indexes/" in file for file in unused_keys_df.inputFiles())
        assert spark.read.parquet(*unused_keys_df.inputFiles()).count() < 1_200


@pytest.mark.parametrize(
    "broadcast_keys", [2_000_000, 0], ids=["broadcast", "shuffled"]
)
def test_ledger_index_tracks_added_deleted_and_modified_files(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(indexes, "BROADCAST_KEYS", broadcast_keys)
    ledger = f"{tmp_path}/ledger"
    keys = ["key-1", "key-11", "key-21"]
    write_ledger_keys(spark, ledger, range(10))
    assert find_unused_keys(spark, ledger, *keys).count() == 2
    initial_data_files = set(tmp_path.glob("ledger/part-*"))
    base_index_files = list_data_files(tmp_path / "ledger/_indexes")

    write_ledger_keys(spark, ledger, range(10, 20))
    assert collect_sorted_rows(find_unused_keys(spark, ledger, *keys)) == [("key-21",)]
    assert base_index_files < list_data_files(tmp_path / "ledger/_indexes")

    for file in initial_data_files:
        file.unlink()
    assert collect_sorted_rows(find_unused_keys(spark, ledger, *keys)) == [
        ("key-1",),
        ("key-21",),
    ]

    for used_key, unused_key in [("key-1", "key-21"), ("key-21", "key-1")]:
        write_rows(
            tmp_path / "ledger/by hand.parquet",
            "idempotency_record",
            [{"idempotency_key": used_key}],
        )
        assert collect_sorted_rows(find_unused_keys(spark, ledger, *keys)) == [
            (unused_key,)
        ]

    idempotency.compact_ledger_index(spark, ledger)
    assert spark.read.parquet(indexes.LEDGER_KEY_INDEX.path(ledger)).count() == 11


def test_small_ledger_appends_trigger_index_compaction_and_rebucketing(
    spark, tmp_path, monkeypatch
):
    for name, value in [
        ("MIN_BUCKETS", 2),
        ("ENTRIES_PER_BUCKET", 2_000),
        ("FILES_PER_BUCKET", 2),
    ]:
        monkeypatch.setattr(indexes, name, value)
    ledger, layouts = f"{tmp_path}/ledger", []
    for key_count in range(4_000, 10_400, 800):
        write_ledger_keys(
            spark,
            ledger,
            range(0 if key_count == 4_000 else key_count - 800, key_count),
        )
        assert collect_sorted_rows(
            find_unused_keys(
                spark, ledger, "key-0", f"key-{key_count - 1}", f"key-{key_count}"
            )
        ) == [(f"key-{key_count}",)]
        layouts.append(indexes.LEDGER_KEY_INDEX.layout(spark, ledger).read())
        assert (
            len(list_active_index_files(indexes.LEDGER_KEY_INDEX, spark, ledger))
            <= 3 * layouts[-1]["buckets"]
        )

    assert (
        any(layout.get("folds") for layout in layouts)
        and layouts[-1]["buckets"] > layouts[0]["buckets"]
    )
    assert indexes.LEDGER_KEY_INDEX.entries(spark, ledger).count() == key_count


def create_indexed_tables(spark, base_dir, orders, lines):
    tables = create_table(spark, base_dir, orders), f"{base_dir}/statement"
    statements.create_statement_table(
        spark, write_rows(base_dir / "lines", "channel_statement", lines), tables[1]
    )
    ref_index.index_channel_refs(spark, *tables)
    return tables


def assert_indexed_reconciliation_matches(spark, table, statement):
    orders_df = spark.read.schema(STORED_ORDER_SCHEMA).parquet(table)
    lines_df = spark.read.schema(STATEMENT_LINE_SCHEMA).parquet(statement)
    expected_df = reconciliation.match_items(orders_df, lines_df)
    assert collect_sorted_rows(
        ref_index.reconcile_by_index(spark, table, statement)
    ) == collect_sorted_rows(expected_df, *ITEM_SCHEMA.names)


def test_ref_indexes_stay_consistent_after_status_events_corrections_and_interruption(
    spark, tmp_path, stop_at_write
):
    orders = [
        order(1, status="INIT", channel_ref=None),
        order(2),
        order(3, merchant_id="M-2"),
    ]
    orders += [order(4, channel_ref="CH_2")]
    table, statement = create_indexed_tables(
        spark,
        tmp_path,
        orders,
        [
            make_statement_line(1, "CH_1"),
            make_statement_line(2, "old"),
            make_statement_line(3, None),
        ],
    )
    base_index_files = list_data_files(
        tmp_path / "orders/_indexes", tmp_path / "statement/_indexes"
    )

    events_path = write_rows(
        tmp_path / "events",
        "status_event",
        [make_status_event(1, "PO_1", "PROCESSING", 5, "CH_1")],
    )
    lifecycle.merge_status_events(spark, events_path, table, f"{tmp_path}/callbacks")
    order_table.delete_merchant_orders(spark, table, ["M-2"])
    feed_path = write_rows(
        tmp_path / "feed",
        "statement_feed",
        [make_feed_line(1, f"2,CH_2,7,CAD,SUCCESS,{date_at(1)}")],
    )
    stop_at_write("/statement")
    with pytest.raises(InterruptedError):
        statements.merge_statement_feed(
            spark, feed_path, statement, f"{tmp_path}/merged"
        )

    expected = [
        ("CH_1", 1, 1, 1, "PROCESSING", date_at(), 1, 10, date_at()),
        ("CH_2", 2, 1, 2, "SUCCESS", date_at(), 2, 7, date_at(1)),
    ]
    assert (
        collect_sorted_rows(ref_index.match_refs(spark, table, statement)) == expected
    )
    assert base_index_files < list_data_files(
        tmp_path / "orders/_indexes", tmp_path / "statement/_indexes"
    )
    assert_indexed_reconciliation_matches(spark, table, statement)

    ref_index.index_channel_refs(spark, table, statement, buckets=3)
    assert (
        collect_sorted_rows(ref_index.match_refs(spark, table, statement)) == expected
    )
    assert spark.catalog.listTables() == []


def test_reconciliation_compacts_fragmented_ref_indexes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(indexes, "FILES_PER_BUCKET", 0)
    table, statement = create_indexed_tables(
        spark,
        tmp_path,
        ORDERS,
        [make_statement_line(1, "CH_3"), make_statement_line(2, "CH_6")],
    )
    order_table.delete_merchant_orders(spark, table, ["M-0"])
    assert ORDER_REF_INDEX.is_fragmented(spark, table)

    assert_indexed_reconciliation_matches(spark, table, statement)
    assert spark.read.parquet(ORDER_REF_INDEX.path(table)).count() == 15


def find_shuffle_exchanges(df, capsys):
    df.explain("formatted")
    return re.findall(r"\(\d+\) Exchange\n.*\n.*", capsys.readouterr().out)


def test_indexed_tables_are_matched_without_shuffle(spark, tmp_path, capsys):
    tables = create_indexed_tables(
        spark,
        tmp_path,
        ORDERS,
        [make_statement_line(line_id, f"CH_{line_id}") for line_id in range(20, 40)],
    )
    assert find_shuffle_exchanges(ref_index.match_refs(spark, *tables), capsys) == []
    assert (
        find_shuffle_exchanges(ref_index.reconcile_by_index(spark, *tables), capsys)
        == []
    )
    assert_indexed_reconciliation_matches(spark, *tables)


def test_newly_skewed_ref_is_distributed_across_buckets(spark, tmp_path, as_if_large):
    orders = [
        order(1, channel_ref="PENDING", merchant_id="M-2"),
        order(2),
        order(3, channel_ref="PENDING"),
    ]
    table, statement = create_indexed_tables(
        spark,
        tmp_path,
        orders,
        [make_statement_line(1, "PENDING"), make_statement_line(2, "CH_2")],
    )
    skewed_orders_path = write_rows(
        tmp_path / "crowd",
        "staged_order",
        [order(n, channel_ref="PENDING") for n in range(10, 810)],
    )
    order_table.append_staged_orders(
        spark, skewed_orders_path, table, str(tmp_path), TIME_ZONE
    )
    order_table.delete_merchant_orders(spark, table, ["M-2"])

    rows_per_file_df = (
        spark.read.parquet(ORDER_REF_INDEX.path(table))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(collect_sorted_rows(rows_per_file_df, "count")) < (200,)
    matched_df = ref_index.match_refs(spark, table, statement).select(
        "channel_ref", "order_count", "order_id", "line_id"
    )
    assert collect_sorted_rows(matched_df) == [
        ("CH_2", 1, 2, 2),
        ("PENDING", 801, 3, 1),
    ]
    assert_indexed_reconciliation_matches(spark, table, statement)
