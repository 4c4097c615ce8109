"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import datetime
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spellgrid.sources.warehouse import Warehouse

NAN = float("nan")
ABSENT = object()

OBSERVATIONS_SCHEMA = "member_id BIGINT, lat DOUBLE, lon DOUBLE, time TIMESTAMP_NTZ, trefhtmx DOUBLE, prect DOUBLE"


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def series_rows(
    values: Iterable, start: str = "2006-01-01", key: tuple = (1, 0.0, 0.0)
) -> list[tuple]:
    """Build observation rows for consecutive days, using the same value for both variables."""
    daily_values = [
        value if value in (None, ABSENT) else float(value) for value in values
    ]
    return [
        (*key, at(start) + datetime.timedelta(days=offset), value, value)
        for offset, value in enumerate(daily_values)
        if value is not ABSENT
    ]


def make_dataframe(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Build a DataFrame via Arrow so that scanning it does not start a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl)


def observations(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, OBSERVATIONS_SCHEMA)


def is_missing(value: object) -> bool:
    return value is None or value != value


def brute_force_runs(
    daily: Mapping[datetime.date, float], threshold: float
) -> list[list]:
    """Return each maximal run of consecutive days at or above the threshold as a list of dates."""
    runs: list[list] = []
    for day in sorted(day for day, value in daily.items() if value >= threshold):
        if runs and (day - runs[-1][-1]).days == 1:
            runs[-1].append(day)
        else:
            runs.append([day])
    return runs


def brute_force_daily(rows: Iterable[tuple]) -> dict[tuple, dict[datetime.date, float]]:
    """Compute daily mean temperatures per series from observation rows."""
    readings = defaultdict(lambda: defaultdict(list))
    for member, lat, lon, time, value, *_ in rows:
        if not any(map(is_missing, (member, lat, lon, time, value))):
            readings[member, lat, lon][time.date()].append(value)
    return {
        key: {day: sum(values) / len(values) for day, values in values_by_day.items()}
        for key, values_by_day in readings.items()
    }


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@contextmanager
def rows_written(warehouse: Warehouse) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each new warehouse file."""
    root, counts = local_path(warehouse.folder), []
    existing = set(root.rglob("*.parquet"))
    yield counts
    counts += [
        pq.read_metadata(path).num_rows
        for path in set(root.rglob("*.parquet")) - existing
    ]


def write_data_dir(path: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert `df` matches the query (any row order, float rtol 1e-9) and return the row count."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    nullable_schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_table(actual), _sort_table(expected.cast(nullable_schema))
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            _assert_close(actual[name].to_numpy(), expected[name].to_numpy(), name)
        else:
            assert actual[name].equals(expected[name]), name
    return actual.num_rows


def _assert_close(actual: np.ndarray, expected: np.ndarray, name: str) -> None:
    scale = np.abs(expected[np.isfinite(expected)]).max(initial=0)
    np.testing.assert_allclose(
        actual, expected, rtol=1e-9, atol=scale * 1e-15, err_msg=name
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding error cannot change the row order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: table[name].cast(pa.float32()) for name in float_columns}
    sort_keys |= {f"{name} in full": table[name] for name in float_columns}
    indexed_keys = pa.table(
        {**sort_keys, "position in table": np.arange(table.num_rows)}
    )
    ordered = indexed_keys.sort_by([(name, "ascending") for name in sort_keys])
    return table.take(ordered["position in table"])


def blosc_frame(
    content, codec="lz4_raw", shuffle="bytes", split=True, block_bytes=1024
):
    """Build a Blosc frame of 4-byte elements directly from the format specification."""

    def shuffle_block(block):
        if shuffle == "bytes":
            return b"".join(block[byte_index::4] for byte_index in range(4))
        if shuffle is None or len(block) % 32:
            return block
        elements = struct.unpack(f"<{len(block) // 4}I", block)
        planes = (
            sum((n >> bit & 1) << i for i, n in enumerate(elements))
            for bit in range(32)
        )
        return b"".join(
            plane.to_bytes(len(elements) // 8, "little") for plane in planes
        )

    def encode_stream(raw):
        encoded = (
            zlib.compress(raw)
            if codec == "zlib"
            else pa.compress(raw, codec, asbytes=True)
        )
        payload = min(raw, encoded, key=len)
        return struct.pack("<I", len(payload)) + payload

    input_offsets = range(0, len(content), block_bytes)
    offset_table = b""
    body = b""
    for offset in input_offsets:
        block = shuffle_block(content[offset : offset + block_bytes])
        step = len(block) // (4 if split and len(block) == block_bytes >= 512 else 1)
        offset_table += struct.pack("<I", 16 + 4 * len(input_offsets) + len(body))
        body += b"".join(
            encode_stream(block[i : i + step]) for i in range(0, len(block), step)
        )
    flags = {"lz4_raw": 0x20, "snappy": 0x40, "zlib": 0x60, "zstd": 0x80}[codec]
    flags |= {None: 0, "bytes": 1, "bits": 4}[shuffle] | (0 if split else 16)
    sizes = len(content), block_bytes, 16 + len(offset_table + body)
    return struct.pack("<4B3I", 2, 1, flags, 4, *sizes) + offset_table + body
