"""Builders for small test tables. All customers, accounts and amounts in the tests are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bookgauge.schema import (
    ACCOUNT_STATE_COLUMNS,
    COLUMN_TYPES,
    SOURCE_COLUMNS,
    TABLE_SCHEMAS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or tuples. `schema` is a DDL string or an input table name."""
    fields = [
        field.split(" ") for field in TABLE_SCHEMAS.get(schema, schema).split(", ")
    ]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    columns = [
        pa.array(
            [_cast_value(record.get(name), dtype) for record in records],
            _ARROW_TYPES[dtype],
        )
        for name, dtype in fields
    ]
    return pa.table(columns, names)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def extract(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "account_extract", rows)


def write_rows(path: Path, schema: str, rows: Iterable[Mapping | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_data_folder(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def account(number: int, **values: object) -> dict:
    """Build an extract row that passes all quality checks by default. `values` overrides fields."""
    row = {
        name: "text" if dtype == "string" else 10
        for name, dtype in COLUMN_TYPES.items()
    }
    ids = {
        "customer_id": number,
        "activity_customer_id": number,
        "account_id": 100 + number,
    }
    valid_categories = {
        "risk_tolerance": "Low",
        "account_type": "savings",
        "loan_status": "approved",
    }
    return row | ids | valid_categories | {"age": 40, "interest_rate": 0.05} | values


def make_update(
    update_id: int, account_id: int | None, changed_at: str, **values: object
) -> dict:
    """Build an account update, by default a valid upsert with no arrival delay. `values` overrides fields."""
    row = {"update_id": update_id, "account_id": account_id, "change_type": "upsert"}
    row |= {"changed_at": changed_at, "received_at": changed_at}
    if values.get("change_type") != "delete":
        row |= {
            name: account(1)[name] for name in ("customer_id", *ACCOUNT_STATE_COLUMNS)
        }
    return row | values


def make_posting(
    posting_id: int, account_id: int | None, posted_at: str, **values: object
) -> dict:
    """Build a posting, by default a deposit of 10 with no arrival delay. `values` overrides fields."""
    row = {
        "posting_id": posting_id,
        "account_id": account_id,
        "kind": "deposit",
        "amount": 10,
    }
    return row | {"posted_at": posted_at, "received_at": posted_at} | values


def make_csv_record(values: Iterable[object]) -> str:
    """Serialize values as one CSV record without a line ending."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def csv_records(
    rows: Iterable[Mapping], columns: Sequence = SOURCE_COLUMNS
) -> list[str]:
    """Return the CSV header and data records for the given source columns."""
    body = (make_csv_record(row.get(column.name) for column in columns) for row in rows)
    return [make_csv_record(column.header for column in columns), *body]


def write_csv(path: Path, records: Iterable[str], line_ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(record + line_ending for record in records).encode())


def _cast_value(value: object, dtype: str) -> object:
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return value
