import pytest
from pyspark.sql import functions as F

from spellgrid.llm.frames import LookupTable, with_first_occurrence
from tests.support import collect_sorted

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in half of its rows, with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(NUM_ROWS).selectExpr(
        "id", "if(id % 2 = 0, 0, id div 4 + 1) AS key"
    )


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_first_occurrence_handles_hot_key_without_partition_skew(skewed):
    result = with_first_occurrence(skewed, ["key"], "id")
    assert collect_sorted(result, "id", "first") == [
        (n, n % 2 * (n // 4 * 4 + 1)) for n in range(NUM_ROWS)
    ]
    assert max_partition_size(result) < NUM_ROWS / 6


def test_non_broadcast_lookup_salts_hot_key(skewed):
    key_counts = LookupTable(
        skewed.groupBy("key").count(), ["key"], may_broadcast=False
    )
    result = key_counts.attach(skewed, ["key"], "size", "id")
    assert collect_sorted(result, "id", "size.count") == [
        (n, 2 if n % 2 else NUM_ROWS / 2) for n in range(NUM_ROWS)
    ]
    assert max_partition_size(result) < NUM_ROWS / 3
