"""Maintenance of Parquet lake tables, expressed as Spark jobs.

File listings come from Spark's own file index: ``_metadata`` columns of a
scan (path, size, modification time) and the ``binaryFile`` source without
its content column, so the listing itself is distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.sinks import tables as sinks


class TableMissing(LookupError):
    """The named table does not exist."""


def _norm_path(col):
    # Spark reports local paths as file:/x or file:///x depending on the API.
    return F.regexp_replace(col, r"^file:/+", "file:///")


def table_health(spark: SparkSession, name: str) -> DataFrame:
    """One row: name, exists, location, newest data-file modification time
    and row count, from one scan.  Raises when the table is missing."""
    if not spark.catalog.tableExists(name):
        raise TableMissing(f"table {name} does not exist")
    location = sinks.table_location(spark, name)
    agg = spark.table(name).select(F.col("_metadata.file_modification_time").alias("m")).agg(
        F.max("m").alias("last_modified"), F.count(F.lit(1)).alias("row_count"))
    return agg.select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"),
                      F.lit(location).alias("location"), "last_modified", "row_count")


def file_rows(df: DataFrame, partition_column: str | None = None) -> DataFrame:
    """Rows stored in each data file a scan reads (partial aggregation per
    file), with the file size."""
    cols = [_norm_path(F.col("_metadata.file_path")).alias("file_path"), F.col("_metadata.file_size").alias("bytes")]
    if partition_column:
        cols.append(F.col(partition_column).alias("_p"))
    keys = ["file_path", "bytes"] + (["_p"] if partition_column else [])
    return df.select(*cols).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def _hidden_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose names start with ``_`` or ``.``, where writers stage files; also those
    nested in them.  Other folders are not searched, so few names reach Spark's driver."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    found, level = [], [path]
    while level:
        inside = [s for p in level for depth in ("", "/*", "/*/*")[:1 if p == path else 3]
                  for s in fs.globStatus(hadoop.Path(f"{p}{depth}/[_.]*")) or []]
        level = sorted({s.getPath().toString() for s in inside if s.isDirectory() and s.getPath().getName() != sinks.MOVES} - set(found))
        found += level
    return found


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under a folder, those in hidden folders included, with size and
    modification time.  ``_file`` is the path as a scan's metadata has it."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([path, *_hidden_folders(spark, path)])
            .select(_norm_path(F.col("path")).alias("file_path"), F.col("length").alias("bytes"),
                    F.col("modificationTime").alias("modified"), _norm_path(F.col("_metadata.file_path")).alias("_file")))


def file_inventory(spark: SparkSession, source: str, partition_column: str | None = None,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """The data files of a table (by name) or of a folder (a path), with
    size, stored rows and partition value; the row counts sum to the rows.
    Ask for a table by name: after a compaction its folder also holds files
    that it no longer reads."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    per_file = file_rows(df, partition_column)
    if partition_column:
        t = df.schema[partition_column].dataType
        pv = F.date_format(F.col("_p"), date_format) if isinstance(t, (T.DateType, T.TimestampType)) else F.col("_p").cast("string")
        per_file = per_file.select("file_path", "bytes", "rows", pv.alias("partition_value"))
    else:
        per_file = per_file.select("file_path", "bytes", "rows", F.lit(None).cast("string").alias("partition_value"))
    return per_file


def vacuum_candidates(spark: SparkSession, name: str, at, retention_days: float = 7.0) -> DataFrame:
    """Files under the table's folder that the table does not read and that
    were last modified before ``at`` minus the retention: replaced or dropped
    partitions, and leftovers of staged or failed writes.  Files without rows
    count as not read.  This only finds the files; removing them is left to
    the operator of the storage."""
    from changelake.functions.scalars import processing_time
    cutoff = processing_time(at) - F.make_dt_interval(secs=F.lit(int(retention_days * 86400)))
    live = spark.table(name).select(_norm_path(F.col("_metadata.file_path")).alias("_file")).distinct()
    return (list_files(spark, sinks.table_location(spark, name)).filter(F.col("modified") < cutoff)
            .join(live, "_file", "left_anti").select("file_path", "bytes", "modified"))


def partition_files(spark: SparkSession, name: str, partition_column: str) -> DataFrame:
    """Per partition of a table: data files, bytes and rows."""
    per_file = file_rows(spark.table(name), partition_column)
    return per_file.groupBy("_p").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
                                      F.sum("rows").alias("rows"))


def compact(spark: SparkSession, name: str, partition_column: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Bin-pack each partition that holds two or more files below the target
    size into as few files as its size needs.  Rows do not change, and readers
    never miss or double one (see ``swap_partitions``).
    Returns per partition: files_before, files_after, rows."""
    per_file = file_rows(spark.table(name), partition_column)
    # One row per partition: bounded by the table's partition count.
    plan = (per_file.groupBy("_p")
            .agg(F.count(F.lit(1)).alias("files_before"), F.sum("bytes").alias("bytes"),
                 F.sum("rows").alias("rows"), F.count_if(F.col("bytes") < target_bytes).alias("small"))
            .collect())
    todo = {r["_p"]: max(1, min(r["files_before"] - 1, math.ceil(r["bytes"] / target_bytes)))
            for r in plan if r["small"] >= 2}
    if todo:
        days = list(todo)
        cond = F.col(partition_column).isin([d for d in days if d is not None])
        if None in days:
            cond = cond | F.col(partition_column).isNull()
        table = spark.table(name)
        planned = spark.createDataFrame(list(todo.items()), T.StructType([
            T.StructField("_p", table.schema[partition_column].dataType), T.StructField("_files", T.IntegerType())]))
        rows = table.filter(cond).join(F.broadcast(planned), F.col(partition_column).eqNullSafe(F.col("_p")))
        slot = F.pmod(F.xxhash64(*table.columns), F.col("_files"))
        packed = rows.withColumn("_slot", slot).repartition(max(1, sum(todo.values())), partition_column, "_slot")
        sinks.swap_partitions(packed.select(*table.columns), name, partition_column, days)
    after = {r["_p"]: r["files"] for r in partition_files(spark, name, partition_column).collect()}
    out = [(None if r["_p"] is None else str(r["_p"]), int(r["files_before"]), int(after.get(r["_p"], 0)),
            int(r["rows"])) for r in plan]
    return spark.createDataFrame(out, "partition_value string, files_before bigint, files_after bigint, rows bigint")


def analyze_table(spark: SparkSession, name: str, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Compute and store the table's statistics (row count, size, column
    statistics for the cost-based optimizer), and return per column: rows,
    exact null count, approximate distinct count, min and max as text."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    df = spark.table(name)
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.approx_count_distinct(c, rsd).alias(f"d{i}"),
                 F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, d{i}, lo{i}, hi{i}" for i, c in enumerate(columns))
    return row.selectExpr(
        "_rows", f"stack({len(columns)}, {stack}) as (column_name, null_count, distinct_count, min_value, max_value)"
    ).select("column_name", F.col("_rows").cast("long").alias("row_count"), F.col("null_count").cast("long"),
             F.col("distinct_count").cast("long"), "min_value", "max_value")


def maintain_table(spark: SparkSession, name: str, partition_column: str, at,
                   retention_days: float = 7.0, target_bytes: int = 128 * 1024 * 1024) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compact, find unreferenced files past retention, and analyze, in that
    order.  Returns the three results."""
    compacted = compact(spark, name, partition_column, target_bytes)
    compacted = sinks.stage(compacted, "compact-report")[0]
    removable = sinks.stage(vacuum_candidates(spark, name, at, retention_days), "vacuum-report")[0]
    stats = analyze_table(spark, name)
    return compacted, removable, stats
