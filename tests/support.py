"""Test helpers for building small source tables and comparing results."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from branchlens.sources import schemas
from branchlens.sources.files import FileSystem

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ts = datetime.fromisoformat


def _to_arrow_type(column, spark_type):
    if column in schemas.PLAN_ARRAY_SCHEMAS:
        return pa.list_(
            pa.struct(
                {
                    name: _ARROW_TYPES[field_type]
                    for name, field_type in schemas.PLAN_ARRAY_SCHEMAS[column].items()
                }
            )
        )
    return _ARROW_TYPES[spark_type]


def to_arrow_table(table, records):
    """Convert records to an Arrow table with the source table's declared schema. Missing columns are null."""
    spark_types = schemas.get_spark_types(table)
    assert all(record.keys() <= spark_types.keys() for record in records)
    schema = pa.schema(
        {
            column: _to_arrow_type(column, spark_type)
            for column, spark_type in spark_types.items()
        }
    )
    return pa.Table.from_pylist(records, schema)


def append_source_file(folder, table, records):
    """Append records to a source table as a new Parquet file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name and rename, so a running stream never reads a partial file.
    pq.write_table(to_arrow_table(table, records), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.glob('*.parquet'))):03d}.parquet"
    )


def write_tables(folder, tables):
    for table in schemas.TABLE_SCHEMAS:
        append_source_file(folder, table, tables.get(table, []))
    return str(folder)


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in schemas.TABLE_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def to_multiset(result, *column_names):
    """Convert a Spark, DuckDB or Arrow result, or selected columns, to a multiset of tuples. Round doubles to 12 significant digits."""
    if not isinstance(result, pa.Table):
        result = (
            result.to_arrow_table()
            if isinstance(result, duckdb.DuckDBPyRelation)
            else result.toArrow()
        )
    table = result.select(column_names) if column_names else result
    columns = [
        [float(f"{v:.12g}") if isinstance(v, float) else v for v in c.to_pylist()]
        for c in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def to_row_set(result, *column_names):
    """Like ``to_multiset``, but assert that there are no duplicate rows and return a set."""
    row_counts = to_multiset(result, *column_names)
    assert row_counts.total() == len(row_counts)
    return set(row_counts)


def assert_same_rows(actual, expected):
    assert actual.columns == expected.columns
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def to_records(df):
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_shuffled_rows(df, column):
    """Execute the DataFrame and count the rows written by shuffles whose schema includes ``column``."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def index_by(key_column, df):
    """Collect rows into a dict keyed by ``key_column``, which must be unique."""
    rows = to_records(df)
    rows_by_key = {row[key_column]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def started(function, items):
    """Run ``function`` on each item concurrently and yield futures by item. Small jobs are mostly query planning, so they overlap well."""
    with ThreadPoolExecutor(6) as executor:
        futures = {item: executor.submit(function, item) for item in items}
        yield futures
        executor.shutdown(cancel_futures=True)


@contextmanager
def stopped_before_publishing(table, version=None):
    """Simulate a job failure after a table's files are written but before the version is committed."""
    original_publish = FileSystem.publish_text
    failing_path = f"/{table}/versions/" + (f"{version:08d}" if version else "")

    def publish_or_fail(fs, path, text):
        if failing_path in path:
            raise OSError("simulated stop")
        original_publish(fs, path, text)

    with patch.object(FileSystem, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


class DealerDataBuilder:
    """Build source tables from valid, compliant defaults that individual tests can override.

    All names and tax ids are synthetic.
    """

    def __init__(self, folder):
        self.folder = folder
        self.tables = defaultdict(list)
        self._ids = count(1)
        code_sets = {
            "TRADE": [2111, 2211, 2260, 4511, 4611, 4711, 7111, 9001],
            "PLAN": [1, 18, 41],
            "RISK": [10, 30, 35],
            "ASSET": [1],
            "HORIZON": [2, 4],
        }
        for code_set, codes in code_sets.items():
            for code in codes:
                self.add(
                    "code_labels",
                    code_set=code_set,
                    code=str(code),
                    label=f"{code_set} {code}",
                )

    def write(self):
        return write_tables(self.folder, self.tables)

    def add(self, table, **record):
        self.tables[table].append(record)
        return record

    def branch(self, code=None, **overrides):
        """Add an active main branch and a manager who can approve for every rep. The manager's user id is the branch id."""
        branch_id = next(self._ids)
        self.add(
            "staff_users",
            user_id=branch_id,
            user_name=f"Manager {branch_id}",
            branch_id=branch_id,
        )
        self.add(
            "approver_grants",
            branch_id=branch_id,
            user_id=branch_id,
            rep_id=0,
            is_primary=1,
        )
        defaults = {
            "branch_id": branch_id,
            "branch_code": code or f"B{branch_id}",
            "branch_type": "M",
            "branch_status": "A",
        }
        return self.add("branches", **defaults | overrides)

    def sub_branch(self, parent, code=None, **overrides):
        return self.branch(
            code, branch_type="S", parent_code=parent["branch_code"], **overrides
        )

    def rep(self, **overrides):
        rep_id = next(self._ids)
        defaults = {
            "rep_id": rep_id,
            "rep_code": f"R{rep_id}",
            "first_name": "Robin",
            "last_name": "Vale",
            "trade_watch": 0,
        }
        return self.add("reps", **defaults | overrides)

    def client(self, branch, rep=None, **overrides):
        client_id = next(self._ids)
        rep = rep or self.rep()
        defaults = {
            "client_id": client_id,
            "tax_id": f"T{client_id}",
            "first_name": "Alex",
            "last_name": "Moor",
            "registered_name": "Moor Holdings",
            "birth_date": ts("1980-05-05"),
            "branch_id": branch["branch_id"],
            "rep_id": rep["rep_id"],
            "rep_code": rep["rep_code"],
        }
        return self.add("investors", **defaults | overrides)

    def plan(self, **overrides):
        defaults = {
            "plan_id": next(self._ids),
            "plan_code": "1",
            "plan_status": "A",
            "plan_setup": ts("2020-01-01"),
        }
        return self.add("plans", **defaults | overrides)

    def fund(self, **overrides):
        defaults = {
            "variant_id": next(self._ids),
            "fund_type": "MF",
            "risk_code": 10,
            "asset_class": 1,
        }
        return self.add("fund_variants", **defaults | overrides)

    def trade(self, client, plan=None, fund=None, versions=({},), **overrides):
        """Add a small wire purchase at the client's branch, with one approved order version per entry in ``versions``."""
        trade_id = next(self._ids)
        defaults = {
            "trade_id": trade_id,
            "order_id": trade_id,
            "branch_id": client["branch_id"],
            "client_id": client["client_id"],
            "plan_id": (plan or self.plan())["plan_id"],
            "variant_id": (fund or self.fund())["variant_id"],
            "trade_code": 2111,
            "wire_number": "W1",
            "trade_date": ts("2026-05-05"),
            "gross_amount": 100.0,
            "net_amount": 100.0,
        }
        branch = next(
            row
            for row in self.tables["branches"]
            if row["branch_id"] == client["branch_id"]
        )
        for version in versions:
            self.order(
                trade_id,
                **{
                    "branch_code": branch["branch_code"],
                    "tier1_user_id": branch["branch_id"],
                }
                | version,
            )
        return self.add("trades", **defaults | overrides)

    def order(self, order_id, **overrides):
        defaults = {
            "order_id": order_id,
            "review_id": next(self._ids),
            "snapshot_id": 1,
            "archived": False,
            "order_entry_date": ts("2026-05-05"),
            "tier1_primary": 1,
        }
        return self.add("order_reviews", **defaults | overrides)

    def change(self, client, changed_at="2026-05-05", **overrides):
        defaults = {
            "event_id": next(self._ids),
            "changed_at": ts(changed_at),
            "client_id": client["client_id"],
            "table_name": "KYC",
            "field_name": "SALARY_CD",
            "new_value": "3",
        }
        return self.add("audit_log", **defaults | overrides)
