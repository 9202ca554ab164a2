"""Helpers for building small tables and comparing results."""

import io
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from threading import Lock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cinetill.schemas import SCHEMAS

_STDOUT_LOCK = Lock()


def timestamp_at_minute(minutes: int) -> datetime:
    """Return the timestamp ``minutes`` minutes after midnight on 2021-12-01."""
    return datetime(2021, 12, 1) + timedelta(minutes=minutes)


def feed(*events: dict, **shared) -> list[dict]:
    """Build events with sequential ids and timestamps, using ``shared`` as default values."""
    return [
        {"event_id": event_id, "ts": timestamp_at_minute(event_id), **shared, **event}
        for event_id, event in enumerate(events, start=1)
    ]


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. Missing values become null, and decimals may be given as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    typed_records = [
        {
            k: Decimal(v) if k in decimal_columns and v is not None else v
            for k, v in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def add_parquet_file(
    shop_dir: str | Path, table_name: str, rows: Iterable[tuple | dict]
) -> None:
    """Append rows to a shop table as a new Parquet part file."""
    table_dir = Path(shop_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"part-{part_number}.parquet",
    )


def write_shop(shop_dir: Path, **tables) -> str:
    """Write all shop tables as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        add_parquet_file(shop_dir, name, tables.get(name, []))
    return str(shop_dir)


def corrupt_parquet_files(paths: Iterable[Path]) -> None:
    """Corrupt Parquet files so that reading rows fails while the footers remain readable."""
    for path in paths:
        content = path.read_bytes()
        column_chunks = pq.read_metadata(path).row_group(0).to_dict()["columns"]
        data_size = sum(chunk["total_compressed_size"] for chunk in column_chunks)
        path.write_bytes(content[:4] + bytes(data_size) + content[4 + data_size :])
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the local paths of a DataFrame's input files."""
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def run_sql(shop_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB with the shop tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(shop_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(statement)


def to_spark_schema(relation: duckdb.DuckDBPyRelation) -> StructType:
    """Convert the schema of a DuckDB relation to a Spark schema."""
    return from_arrow_schema(
        pa.table(relation.limit(0)).schema, prefer_timestamp_ntz=True
    )


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(map(_decimal_to_str, rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_broadcast_operators(df: DataFrame) -> set[str]:
    """Return the names of the physical plan operators below a BroadcastExchange."""
    operators, broadcast_indent = set(), None
    for indent, operator in re.findall(
        r"^([ :+*-]*)(\w+).* \(\d+\)$", get_physical_plan(df), re.MULTILINE
    ):
        if broadcast_indent is not None and len(indent) > broadcast_indent:
            operators.add(operator)
        else:
            broadcast_indent = len(indent) if operator == "BroadcastExchange" else None
    return operators


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _decimal_to_str(value):
    if isinstance(value, dict):
        return tuple(map(_decimal_to_str, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_decimal_to_str, value))
    return str(value) if isinstance(value, Decimal) else value
