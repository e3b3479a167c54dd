"""Audit the stored indexes against their tables and repair any drift.

The library's jobs keep the indexes in sync, but files that are restored from a backup, lost or modified by another tool
cause silent drift: an order number missing from its index can be stored twice, an idempotency key missing from its
index is charged again, and a stale channel ref entry causes an order to be reconciled with outdated values.

Each table is compared with its index in a single shuffle on all entry columns, so a hot channel ref causes no skew.
"""

import logging
import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.idempotency import open_ledger_index
from tallyhouse.plans.order_table import open_order_table
from tallyhouse.sources.indexes import (
    LEDGER_KEY_INDEX,
    LINE_REF_INDEX,
    ORDER_NUMBER_INDEX,
    ORDER_REF_INDEX,
    Index,
)
from tallyhouse.sources.storage import (
    ensure_checkpoint_dir,
    finish_interrupted_rewrite,
    read_validated,
)

log = logging.getLogger(__name__)


def audit_indexes(
    spark: SparkSession,
    table_path: str,
    statement_path: str | None = None,
    ledger_path: str | None = None,
) -> DataFrame:
    """Return one row per faulty entry in the order table's indexes, and in the statement and ledger indexes if given.

    The columns are ``index_name``, ``key``, ``row_id`` (of the order or statement line) and ``fault``. An entry is
    ``MISSING`` if it is only in the table and ``STALE`` if it is only in the index, so a modified row appears as both.
    It is ``MISCOUNTED`` if lookups are correct but its net ``sign`` is wrong, which would mask the row's next change.

    Interrupted writes are completed first and are not reported as faults, so treat the audit as a writer to the tables.
    """
    return reduce(
        DataFrame.unionByName,
        (
            _classify_index_faults(index, drift)
            for index, _, drift in _iter_index_drifts(
                spark, table_path, statement_path, ledger_path
            )
        ),
    )


def repair_indexes(
    spark: SparkSession,
    table_path: str,
    statement_path: str | None = None,
    ledger_path: str | None = None,
) -> DataFrame:
    """Repair and return the faults that ``audit_indexes`` finds, treating the tables as the source of truth.

    Only corrections are appended, so a consistent index is left untouched and every index stays usable during the
    repair. Corrections are computed from the current index contents, so an interrupted repair is safe to rerun.
    """
    ensure_checkpoint_dir(spark)
    repaired_faults = []
    for index, path, drift in _iter_index_drifts(
        spark, table_path, statement_path, ledger_path
    ):
        drift = drift.checkpoint()
        if fault_count := drift.count():
            log.warning("mending %d entries of %s", fault_count, index.path(path))
            index.add(
                drift.select(*index.columns, "sign"), path, change=uuid.uuid4().hex
            )
        repaired_faults.append(_classify_index_faults(index, drift))
    return reduce(DataFrame.unionByName, repaired_faults)


def _iter_index_drifts(
    spark: SparkSession,
    table_path: str,
    statement_path: str | None,
    ledger_path: str | None,
) -> Iterator[tuple[Index, str, DataFrame]]:
    """Yield ``(index, table path, drift)`` for each existing index of the given tables."""
    open_order_table(spark, table_path)
    if statement_path:
        finish_interrupted_rewrite(spark, statement_path, "statement_date")
    if ledger_path:
        open_ledger_index(spark, ledger_path)

    tables = [
        (table_path, ORDER_NUMBER_INDEX, ORDER_REF_INDEX),
        (statement_path, LINE_REF_INDEX),
        (ledger_path, LEDGER_KEY_INDEX),
    ]
    for path, *indexes in tables:
        if path and (
            existing_indexes := [
                index for index in indexes if index.layout(spark, path).read()
            ]
        ):
            table_rows = read_validated(spark, path, existing_indexes[0].table)
            yield from (
                (index, path, index.drift(table_rows, path))
                for index in existing_indexes
            )


def _classify_index_faults(index: Index, drift: DataFrame) -> DataFrame:
    in_table = F.col("wanted") > 0
    in_index = F.col("held") > 0
    row_id = (
        F.col(index.columns[1]) if len(index.columns) > 1 else F.lit(None).cast("long")
    )
    return drift.select(
        F.lit(index.name).alias("index_name"),
        F.col(index.key).alias("key"),
        row_id.alias("row_id"),
        F.when(in_table == in_index, "MISCOUNTED")
        .when(in_table, "MISSING")
        .otherwise("STALE")
        .alias("fault"),
    )
