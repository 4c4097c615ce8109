"""Read input tables from a data directory, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_OBSERVATION = "member_id BIGINT, lat DOUBLE, lon DOUBLE, time TIMESTAMP_NTZ, trefhtmx DOUBLE, prect DOUBLE"

# Tables with a fixed schema. For the others, such as an archive with extra variables or a wide
# table with its own model columns, the schema is inferred from the files.
SCHEMAS = {
    "observation_feed": f"delivery_id BIGINT, received_at TIMESTAMP_NTZ, {_OBSERVATION}",
    "baseline_thresholds": (
        "member_id BIGINT, lat DOUBLE, lon DOUBLE, event_kind STRING, percentile DOUBLE, "
        "quant DOUBLE"
    ),
    "cell_thresholds": "lat DOUBLE, lon DOUBLE, quant DOUBLE",
    "cube_stores": (
        "store_id BIGINT, var_name STRING, units STRING, member_ids ARRAY<BIGINT>, "
        "day_offsets ARRAY<INT>, lats ARRAY<DOUBLE>, lons ARRAY<DOUBLE>, chunk_shape ARRAY<INT>, "
        "codec STRING, fill_value DOUBLE"
    ),
    "cube_chunks": "chunk_path STRING, store_id BIGINT, chunk_key STRING, payload BINARY",
    "run_configs": "config_id BIGINT, config_json STRING",
    "job_log": (
        "job_id STRING, status STRING, successful BOOLEAN, start_time TIMESTAMP_NTZ, "
        "end_time TIMESTAMP_NTZ, cpu_cost BIGINT, memory_cost BIGINT, polled_at TIMESTAMP_NTZ"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table; ``<name>.parquet`` may be a single file or a directory."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
