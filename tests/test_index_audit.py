"""Test detection and repair of indexes that are out of sync with their tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import idempotency, order_table, ref_index, statements
from tallyhouse.plans.index_audit import audit_indexes, repair_indexes
from tallyhouse.sources.indexes import LEDGER_KEY_INDEX, ORDER_NUMBER_INDEX, Index
from tallyhouse.sources.schemas import STORED_ORDER_SCHEMA
from tests.support import (
    TEST_SECRET,
    TIME_ZONE,
    list_data_files,
    make_statement_line,
    order,
    make_request,
    collect_sorted_rows,
    write_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    export_path = write_rows(
        tmp_path / "export",
        "payment_order",
        [order(1), order(2), order(3, channel_ref=None)],
    )
    order_table.create_order_table(spark, export_path, f"{tmp_path}/orders", TIME_ZONE)
    return f"{tmp_path}/orders"


def overwrite_bypassing_indexes(spark, table, transform):
    updated_df = transform(
        spark.read.schema(STORED_ORDER_SCHEMA).parquet(table)
    ).checkpoint()
    updated_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        table, "overwrite", "business_date"
    )


def test_repair_is_append_only_for_updated_and_deleted_orders(spark, tmp_path, table):
    statement = f"{tmp_path}/statement"
    lines_path = write_rows(
        tmp_path / "in", "channel_statement", [make_statement_line(1, "CH_1")]
    )
    statements.create_statement_table(spark, lines_path, statement)
    ref_index.index_channel_refs(spark, table, statement)
    overwrite_bypassing_indexes(
        spark,
        table,
        lambda df: df.where("id != 2").withColumn("status", F.lit("FAILED")),
    )
    order_files = list_data_files(tmp_path / "orders")
    statement_files = list_data_files(tmp_path / "statement")

    assert collect_sorted_rows(repair_indexes(spark, table, statement)) == [
        ("order_numbers", "PO_2", 2, "STALE"),
        ("order_refs", "CH_1", 1, "MISSING"),
        ("order_refs", "CH_1", 1, "STALE"),
        ("order_refs", "CH_2", 2, "STALE"),
    ]
    assert order_files < list_data_files(
        tmp_path / "orders"
    ) and statement_files == list_data_files(tmp_path / "statement")
    assert collect_sorted_rows(audit_indexes(spark, table, statement)) == []
    assert collect_sorted_rows(
        ref_index.match_refs(spark, table, statement), "channel_ref", "order_status"
    ) == [("CH_1", "FAILED")]


def test_repair_is_idempotent_when_interrupted_after_write(spark, table, monkeypatch):
    ORDER_NUMBER_INDEX.add(
        ORDER_NUMBER_INDEX.entries_of(spark.read.parquet(table).where("id = 1")),
        table,
        change="stray",
    )
    overwrite_bypassing_indexes(
        spark, table, lambda df: df.replace("PO_3", "", "order_no")
    )
    assert collect_sorted_rows(audit_indexes(spark, table), "key", "fault") == [
        ("", "MISSING"),
        ("PO_1", "MISCOUNTED"),
        ("PO_3", "STALE"),
    ]
    original_add = Index.add

    def add_then_fail(*args, **kwargs):
        original_add(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Index, "add", add_then_fail)
    with pytest.raises(InterruptedError):
        repair_indexes(spark, table)

    assert collect_sorted_rows(repair_indexes(spark, table)) == []
    assert collect_sorted_rows(order_table.find_order(spark, table, ""), "id") == [(3,)]


def test_repair_restores_missing_ledger_index_keys(spark, tmp_path, table):
    ledger = f"{tmp_path}/ledger"
    write_rows(tmp_path / "ledger/0.parquet", "idempotency_record", [])
    requests_path = write_rows(
        tmp_path / "requests",
        "payment_request",
        [make_request(1, "a"), make_request(2, "")],
    )
    idempotency.extend_ledger(spark, requests_path, ledger, TEST_SECRET)
    idempotency.compact_ledger_index(spark, ledger)
    for file in (tmp_path / "ledger/_indexes").rglob("*.parquet"):
        pq.write_table(pq.read_schema(file).empty_table(), file)
        file.with_name(f".{file.name}.crc").unlink()

    faults_df = repair_indexes(spark, table, ledger_path=ledger)

    assert collect_sorted_rows(faults_df, "index_name", "key", "fault") == [
        ("keys", "", "MISSING"),
        ("keys", "a", "MISSING"),
    ]
    assert collect_sorted_rows(LEDGER_KEY_INDEX.entries(spark, ledger)) == [
        ("",),
        ("a",),
    ]


def test_audit_uses_single_shuffle(spark, table):
    plan = audit_indexes(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
