"""CSV readers and writers for plain tables and directories of wide files with per-file headers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spellgrid.functions.dates import parse_time
from spellgrid.functions.values import array_mean, finite_number
from spellgrid.keys import CELL, WIDE_KEYS
from spellgrid.scratch import stage
from spellgrid.sources.layout import Layout

_FORMAT = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_EMPTY = "empty"
_HEADER = "repeated header"

REJECTED_LINES = Layout(
    "Lines of wide CSV files that could not be loaded",
    {
        "file_name": ("STRING", "Name of the file"),
        "line": ("STRING", "Text of the line"),
        "reason": ("STRING", "The first fault found"),
        "occurrences": ("BIGINT", "How often the file holds this line"),
    },
)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that share a header. Without a schema, inference takes an extra pass."""
    reader = spark.read.options(**_FORMAT, enforceSchema=False)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory of CSV files with headers and read it back.

    Nulls are written as empty fields, numbers at full precision and timestamps to the second.
    """
    df.write.options(**_FORMAT).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


class WideCsv:
    """Wide CSV files, parsed once, with ``lat``, ``lon``, ``time`` and one column per model.

    Models and column order may vary between files. A line is valid if it has the same field count
    as the header, finite coordinates and a valid timestamp. Fields may be quoted, but must not
    contain commas, quotes or line breaks.
    """

    def __init__(self, spark: SparkSession, *paths: str) -> None:
        """Read files or directories without glob expansion. Large files are split across tasks."""
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        lines_df = spark.read.text(escaped_paths).selectExpr(
            "_metadata.file_path", "_metadata.file_block_start", "value AS line"
        )
        self._parsed = stage(
            _parse(
                lines_df.join(stage(_extract_headers(lines_df)), "file_path", "left")
            )
        )

    def values(self) -> DataFrame:
        """Unpivot to one row per valid line and ``model``; ``value`` is a finite number or null."""
        pairs = F.arrays_zip(
            F.col("models").alias("model"), F.col("values").alias("value")
        )
        return self._good().select("file_name", *CELL, "datetime", F.inline(pairs))

    def means(self) -> DataFrame:
        """Return one row per valid line with the ``mean`` across its models."""
        mean = array_mean(F.col("values"))
        return self._good().select("file_name", *CELL, "datetime", mean.alias("mean"))

    def rejected(self) -> DataFrame:
        """Return the invalid lines with the :data:`REJECTED_LINES` schema."""
        # Exclude each file's actual header from the count; only its duplicates are rejected.
        expected_header_count = (F.col("reason") == _HEADER).cast("int")
        return (
            self._parsed.filter(F.col("reason") != _EMPTY)
            .groupBy("file_name", "line", "reason")
            .agg((F.count("*") - expected_header_count).alias("occurrences"))
            .filter(F.col("occurrences") > 0)
        )

    def ledger(self) -> DataFrame:
        """Return per-file load statistics.

        Includes valid and rejected line counts, and the time range and maximum mean of valid lines.
        """
        entries_df = (
            self._parsed.select("file_name")
            .unionByName(self.means(), allowMissingColumns=True)
            .unionByName(self.rejected(), allowMissingColumns=True)
        )
        return entries_df.groupBy("file_name").agg(
            F.count("datetime").alias("good_lines"),
            F.coalesce(F.sum("occurrences"), F.lit(0)).alias("bad_lines"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
            F.max("mean").alias("max_mean"),
        )

    def _good(self) -> DataFrame:
        return self._parsed.filter(F.col("reason").isNull())


def _split_fields(line: Column) -> Column:
    return F.split(F.replace(line, F.lit('"'), F.lit("")), ",")


def _file_name(file_path: Column) -> Column:
    """Extract and decode the file name. Spark reports paths as URIs, where ``+`` is literal."""
    return F.url_decode(
        F.replace(F.substring_index(file_path, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header (the first line naming all key columns) and column indices."""
    line = F.col("line")
    names = _split_fields(F.col("header"))
    has_key_columns = (
        F.size(F.array_except(F.lit(list(WIDE_KEYS)), _split_fields(line))) == 0
    )
    headers_df = (
        lines_df.filter(line.contains("time") & has_key_columns)
        .withColumn(
            "place", F.struct("file_block_start", F.monotonically_increasing_id())
        )
        .groupBy("file_path")
        .agg(F.min_by("line", "place").alias("header"))
    )
    columns = F.transform(
        names, lambda name, idx: F.struct(name.alias("name"), idx.alias("at"))
    )
    models = F.filter(columns, lambda column: ~column["name"].isin(*WIDE_KEYS))
    return headers_df.select(
        "file_path",
        "header",
        _file_name(F.col("file_path")).alias("file_name"),
        F.size(names).alias("width"),
        *[
            (F.array_position(names, key) - 1).cast("int").alias(f"{key}_at")
            for key in WIDE_KEYS
        ],
        models["name"].alias("models"),
        models["at"].alias("models_at"),
    )


def _parse(lines_with_header_df: DataFrame) -> DataFrame:
    fields = F.col("fields")
    parsed_df = lines_with_header_df.withColumn(
        "fields", _split_fields(F.col("line"))
    ).withColumns(
        {
            "lat": finite_number(F.get(fields, "lat_at")),
            "lon": finite_number(F.get(fields, "lon_at")),
            "datetime": parse_time(F.get(fields, "time_at")),
        }
    )
    reason = (
        F.when(F.col("line") == "", _EMPTY)
        .when(F.col("header").isNull(), "no header")
        .when(F.col("line") == F.col("header"), _HEADER)
        .when(F.size(fields) != F.col("width"), "wrong number of fields")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "bad coordinates")
        .when(F.col("datetime").isNull(), "bad time")
    )
    return parsed_df.select(
        F.coalesce("file_name", _file_name(F.col("file_path"))).alias("file_name"),
        *CELL,
        "datetime",
        "models",
        F.transform("models_at", lambda idx: finite_number(F.get(fields, idx))).alias(
            "values"
        ),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
    )
