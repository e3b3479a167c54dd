"""Helpers for building small test tables and comparing job results with DuckDB."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators import hot_keys
from tallyhouse.sources import schemas

TABLE_SCHEMAS = {
    "payment_request": schemas.REQUEST,
    "payment_order": schemas.ORDER,
    "staged_order": schemas.ORDER,
    "idempotency_record": schemas.LEDGER_RECORD_SCHEMA,
    "status_event": schemas.STATUS_EVENT_SCHEMA,
    "channel_statement": schemas.STATEMENT_LINE_SCHEMA,
    "statement_feed": schemas.FEED_LINE_SCHEMA,
    "order_lookup": schemas.ORDER_LOOKUP_SCHEMA,
    "request_log": schemas.LOG_ENTRY_SCHEMA,
    "load_metric": schemas.METRIC_LINE_SCHEMA,
}

TIME_ZONE = "America/Toronto"
BASE_TIME = datetime(2024, 3, 1, 17, tzinfo=UTC)


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp relative to noon on 1 March 2024, Toronto time."""
    return BASE_TIME + timedelta(days=days, seconds=seconds)


def date_at(days: int = 0) -> date:
    """Return a date relative to 1 March 2024."""
    return BASE_TIME.date() + timedelta(days=days)


# This secret and all merchants, payments and keys produced by the builders below are synthetic test data.
TEST_SECRET = "not a real secret"


def body(merchant: str = "M-1", amount: str = "10.00", currency: str = "CAD") -> str:
    return f'{{"merchantId":"{merchant}","amount":"{amount}","currency":"{currency}"}}'


def make_request(
    request_id: int, key: str | None = None, seconds: float = 0, **changes
) -> dict:
    timestamps = {
        "received_at": timestamp_at(seconds),
        "completed_at": timestamp_at(seconds + 0.02),
    }
    return {
        "request_id": request_id,
        "idempotency_key": key,
        "body": body(),
        **timestamps,
        **changes,
    }


def order(number: int, amount: str | None = "10", **changes) -> dict:
    created_at = changes.get("created_at", timestamp_at())
    return {
        "id": number,
        "order_no": f"PO_{number}",
        "merchant_id": "M-1",
        "amount": amount and Decimal(amount),
        "currency": "CAD",
        "status": "SUCCESS",
        "channel_ref": f"CH_{number}",
        "created_at": created_at,
        "updated_at": created_at,
        **changes,
    }


def make_statement_line(
    line_id: int, ref: str | None, amount: str = "10", days: int = 0, **changes
) -> dict:
    return {
        "line_id": line_id,
        "channel_ref": ref,
        "amount": Decimal(amount),
        "currency": "CAD",
        "status": "SUCCESS",
        "statement_date": date_at(days),
        "delivered_at": timestamp_at(-3600, days + 1),
        **changes,
    }


def make_status_event(
    event_id: int,
    order_no: str | None,
    to_status: str | None,
    seconds: float,
    ref: str | None = None,
) -> dict:
    return dict(
        zip(
            schemas.STATUS_EVENT_SCHEMA.names,
            [event_id, order_no, to_status, ref, timestamp_at(seconds)],
        )
    )


def make_log_entry(
    request_id: int,
    status: int = 201,
    ms: float | None = 20.0,
    seconds: float = 0,
    **changes,
) -> dict:
    return {
        **dict(
            zip(
                schemas.LOG_ENTRY_SCHEMA.names,
                [request_id, "live", status, ms, timestamp_at(seconds), None],
            )
        ),
        **changes,
    }


def make_feed_line(
    feed_id: int, raw_line: str, file_name: str = "statement.csv", days: int = 5
) -> dict:
    return {
        "feed_id": feed_id,
        "file_name": file_name,
        "delivered_at": timestamp_at(days=days),
        "raw_line": raw_line,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows as one Parquet file with the schema of the named table, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )
    return str(path)


def rename_column(path: str, old_name: str, new_name: str) -> str:
    """Rename a column in a Parquet file to simulate schema drift, and return the file's path."""
    pq.write_table(pq.read_table(path).rename_columns({old_name: new_name}), path)
    return path


def list_data_files(*folders: Path) -> set[Path]:
    """List all data files under the given folders, so tests can check that a job has not rewritten them."""
    return {file for folder in folders for file in folder.rglob("part-*")}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to a data folder and return its path. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


@contextmanager
def treated_as_large(spark: SparkSession):
    """Force small tables through the large-table code paths: key salting, shuffle joins and group splitting."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    with patch.multiple(hot_keys, HOT_KEY_ROWS=4, SAMPLE_FRACTION=1.0):
        yield
    for name in conf_overrides:
        spark.conf.unset(name)


@contextmanager
def counted_shuffles(spark: SparkSession, folder: Path):
    """Count the ``rows`` and ``bytes`` shuffled by jobs in the ``with`` block, using an event log in a new folder."""
    folder.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    shuffle_totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield shuffle_totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            shuffle_totals.update(
                rows=metrics["Shuffle Records Written"],
                bytes=metrics["Shuffle Bytes Written"],
            )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB over the tables in a data folder."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first. Timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result. Only floats are compared with a tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )

    exact_cols = [field.name for field in actual.schema if field.type != pa.float64()]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual, *exact_cols, *float_cols),
        collect_sorted_rows(expected, *exact_cols, *float_cols),
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
