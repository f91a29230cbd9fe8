"""Rewrites of partitions and the search for unread files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changelake.functions.scalars import temporal_text
from changelake.maintenance import tables as maint
from changelake.session import fresh_dir
from changelake.sinks import tables

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
LATER = "2100-01-01T00:00:00Z"  # past retention for every file


@pytest.fixture
def table(spark):
    """Three partitions, the null day included, of three small files each."""
    name = f"t_{fresh_dir(spark, 'x').rsplit('-', 1)[1]}"
    rows = spark.createDataFrame([(i, DAYS[i % 3]) for i in range(27)], "id bigint, day date")
    tables.ensure_table(spark, name, rows.schema, fresh_dir(spark, "test-maintenance"), ["day"])
    for i in range(3):
        tables.append_table(rows.where(F.col("id") % 9 >= 3 * i).where(F.col("id") % 9 < 3 * i + 3), name)
    return name


def ids(spark, name):
    return sorted(r.id for r in spark.table(name).collect())


def test_compaction_swaps_partitions(spark, table):
    before = set(spark.table(table).inputFiles())
    report = {r.partition_value: (r.files_before, r.files_after, r.rows) for r in maint.compact(spark, table, "day").collect()}
    assert report == {d and str(d): (3, 1, 9) for d in DAYS}
    assert ids(spark, table) == list(range(27))
    # A reader that planned on the old files still finds them; now they are unread.
    assert {f["file_path"] for f in maint.vacuum_candidates(spark, table, LATER).collect()} == before
    more = spark.createDataFrame([(100 + i, d) for i, d in enumerate(DAYS)], "id bigint, day date")
    tables.append_table(more, table)
    assert ids(spark, table) == [*range(27), 100, 101, 102]
    assert tables.delete_where(spark, table, F.col("id") < 30, "day") == 27
    assert ids(spark, table) == [100, 101, 102]
    tables.overwrite_partitions(more.where("id = 100").withColumn("id", F.col("id") + 100), table)
    assert ids(spark, table) == [101, 102, 200]


def test_deleted_rows_stay_deleted(spark, table):
    maint.compact(spark, table, "day")
    assert tables.delete_where(spark, table, F.col("id") % 3 != 1, "day") == 18
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["day=2024-01-02"]
    tables.append_table(spark.createDataFrame([(100, DAYS[0]), (101, None)], "id bigint, day date"), table)
    assert ids(spark, table) == [*range(1, 27, 3), 100, 101]


def test_vacuum_finds_staged_and_failed_writes(spark, table):
    location = tables.table_location(spark, table)
    assert maint.vacuum_candidates(spark, table, LATER).count() == 0
    left = [f"{location}/{f}" for f in ("_temporary/0/_temporary/attempt_1/day=2024-01-01", ".spark-staging-1/day=2024-01-02", "day=1999-01-01")]
    for folder in left:
        spark.range(1).coalesce(1).write.parquet(folder)
    found = [r.file_path.rsplit("/", 1)[0] for r in maint.vacuum_candidates(spark, table, LATER).collect()]
    assert sorted(f.removeprefix("file://") for f in found) == sorted(f.removeprefix("file:") for f in left)
    assert maint.vacuum_candidates(spark, table, "2024-01-01T00:00:00Z").count() == 0


def test_temporal_text_keeps_the_wire_form(spark):
    assert spark.sql("SELECT '2024-01-01T00:00:00Z' AS t").select(temporal_text("t")).first()[0] == "2024-01-01T00:00:00Z"
