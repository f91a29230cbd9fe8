"""Table writes on Parquet: create, append, overwrite partitions, replace,
append with schema evolution, insert-if-absent and delete.

Targets are catalog tables stored as Parquet at a given location and
partitioned by a derived column (a UTC day), so partitions are tracked by
the catalog and Spark prunes them.  Rewrites go through a staging folder
under the shared work folder, because Spark refuses to overwrite a table
that the same query reads.  Plain Parquet is not transactional: use one
writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.session import fresh_dir


class SchemaMismatch(ValueError):
    """An existing table's schema differs from the one a job writes."""


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create the table if absent (Parquet, Snappy).  Raise when a table of
    that name exists with another schema.  Returns True when created.

    A catalog may forget tables between sessions, as Spark's own does.  A table
    created over the files of an earlier session gets all their partitions,
    those that were moved included."""
    if spark.catalog.tableExists(name):
        # From the catalog: reading the table here would fix its list of files for this session.
        want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        have = [(c.name, c.dataType) for c in spark.catalog.listColumns(name)]
        if sorted(want) != sorted(have):
            raise SchemaMismatch(f"table {name} exists with schema {have}, expected {want}")
        return False
    earlier = partition_by and exists(spark, location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet{part} LOCATION '{location}' "
              f"OPTIONS ('compression' 'snappy')")
    if earlier:
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
        for value, folder in moved_partitions(spark, location).items():
            _point(spark, name, partition_by[0], value, folder)
        spark.catalog.refreshTable(name)
    return True


def exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


#: Folder inside a table's that records which partitions were moved, and where to.
MOVES = "_moves"


def _note_moves(spark: SparkSession, location: str, folders: Mapping[str | None, str | None]) -> None:
    """Record new folders of partitions (None: back in their usual place)."""
    path = f"{location.rstrip('/')}/{MOVES}"
    last = spark.read.schema(_MOVE).json(path).agg(F.max("number")).first()[0] if exists(spark, path) else None
    rows = [((last or 0) + 1, value, folder) for value, folder in folders.items()]
    if rows:
        spark.createDataFrame(rows, _MOVE).coalesce(1).write.mode("append").json(path)


_MOVE = "number bigint, value string, folder string"


def moved_partitions(spark: SparkSession, location: str) -> dict[str | None, str]:
    """Folder of every partition that lies outside its usual place: one entry per partition at most."""
    path = f"{location.rstrip('/')}/{MOVES}"
    if not exists(spark, path):
        return {}
    last = spark.read.schema(_MOVE).json(path).groupBy("value").agg(F.max_by("folder", "number").alias("folder"))
    return {r.value: r.folder for r in last.collect() if r.folder}


def _point(spark: SparkSession, name: str, column: str, value, folder: str) -> None:
    part = _partition(column, value)
    spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {part}")
    spark.sql(f"ALTER TABLE {_quote(name)} {part} SET LOCATION '{folder}'")


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _aligned(df: DataFrame, spark: SparkSession, name: str, cluster: bool = True) -> DataFrame:
    """Columns in table order (insertInto matches by position), nulls for
    absent ones.  For a partitioned table the rows are first rebalanced on
    the partition columns: each partition value is written by few tasks
    (few files), and adaptive execution splits a hot value and coalesces
    small ones."""
    out = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in table_columns(spark, name)])
    parts = partition_columns(spark, name) if cluster else []
    return out.hint("rebalance", *parts) if parts else out


def append_table(df: DataFrame, name: str) -> None:
    """Append rows into their partitions."""
    _aligned(df, df.sparkSession, name).write.insertInto(name)


def overwrite_partitions(df: DataFrame, name: str, cluster: bool = True) -> None:
    """Replace only the partitions present in ``df``; others stay."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        _aligned(df, spark, name, cluster).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, old)


def replace_table(df: DataFrame, name: str) -> None:
    """Replace the table's whole content."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        _aligned(df, spark, name).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, old)


def append_parquet(df: DataFrame, path: str, files: int | None = None,
                   partition_by: Sequence[str] = ()) -> None:
    """Append to a Parquet folder without touching earlier files, optionally
    as a set number of files."""
    out = df.repartition(files) if files else df
    w = out.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder's content."""
    df.write.mode("overwrite").parquet(path)


def append_evolving(df: DataFrame, name: str) -> list[str]:
    """Append rows that may carry new columns: the columns are added to the
    table's schema first, so older rows read them as null.  Returns the
    added column names."""
    spark = df.sparkSession
    existing = set(table_columns(spark, name))
    added = [f for f in df.schema.fields if f.name not in existing]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    append_table(df, name)
    return [f.name for f in added]


def stage(df: DataFrame, label: str = "stage") -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the shared work folder and read
    it back, cutting the lineage (and any reference to the target)."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def _partition(column: str, value) -> str:
    return f"PARTITION (`{column}` = " + ("null)" if value is None else f"'{value}')")


def swap_partitions(rows: DataFrame, name: str, column: str, values: Sequence) -> None:
    """Give the partitions ``values`` (dates, numbers or plain words) the content ``rows``, without a gap.

    The rows are written to a new folder inside the table's, then each
    partition is pointed at its part, so a reader finds either the old files
    or the new ones.  The old files stay until they are vacuumed.  The moves
    are noted first, for sessions whose catalog does not know the table."""
    spark = rows.sparkSession
    location = table_location(spark, name).rstrip("/")
    folder = f"{location}/_rewritten/{uuid.uuid4().hex}"
    rows.write.partitionBy(column).parquet(folder)
    folders = {None if v is None else str(v): f"{folder}/{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}
    _note_moves(spark, location, folders)
    for v, part in folders.items():
        _point(spark, name, column, v, part)
    spark.catalog.refreshTable(name)


def one_row_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Per key the row with the greatest ``order_by`` (ties: any one)."""
    others = [c for c in rows.columns if c not in keys]
    s = F.struct(*[F.col(c) for c in others])
    return (rows.groupBy(*keys).agg(F.max_by(s, F.col(order_by)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def insert_missing(target: str, rows: DataFrame, keys: Sequence[str], order_by: str) -> int:
    """Insert-or-do-nothing: append one row (the latest by ``order_by``) for
    each key absent from the target.  Existing rows are not rewritten.
    Returns the number of inserted rows."""
    spark = rows.sparkSession
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    present = spark.table(target).select(*keys).filter(not_null)
    candidates = one_row_per_key(rows, keys, order_by).join(present, list(keys), "left_anti")
    staged, path = stage(candidates, "insert")
    n = staged.count()
    if n:
        append_table(staged, target)
    remove_own(spark, path)
    return n


def delete_where(spark: SparkSession, target: str, predicate: Column, partition_column: str) -> int:
    """Delete rows where ``predicate`` is true (a null predicate keeps the
    row) and return how many were removed.

    Only partitions holding a matching row are rewritten, and readers never
    miss a kept row (see ``swap_partitions``).  A partition left without rows
    is dropped from the catalog and its folder emptied, so that later appends
    bring no deleted row back."""
    table = spark.table(target)
    hit = F.coalesce(predicate, F.lit(False))
    # One row per partition: bounded by the table's partition count.
    found = (table.groupBy(partition_column).agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("rows"))
             .where("hits > 0").collect())
    partly = [r[0] for r in found if r["hits"] < r["rows"]]
    if partly:
        affected = F.col(partition_column).isin([d for d in partly if d is not None])
        if None in partly:
            affected = affected | F.col(partition_column).isNull()
        kept = table.filter(affected & ~hit).hint("rebalance", partition_column)
        swap_partitions(kept, target, partition_column, partly)
    cols = [c for c in table_columns(spark, target) if c != partition_column]
    nulls = ", ".join(f"CAST(NULL AS {table.schema[c].dataType.simpleString()}) AS `{c}`" for c in cols)
    emptied = [r[0] for r in found if r["hits"] == r["rows"]]
    for day in emptied:
        part = _partition(partition_column, day)
        # Dropped first: the overwrite then empties the default folder, also if the partition lay elsewhere.
        spark.sql(f"ALTER TABLE {_quote(target)} DROP IF EXISTS {part}")
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(target)} {part} SELECT {nulls} WHERE false")
        spark.sql(f"ALTER TABLE {_quote(target)} DROP IF EXISTS {part}")
    if emptied:
        location = table_location(spark, target)
        names = {None if day is None else str(day) for day in emptied}
        _note_moves(spark, location, {v: None for v in moved_partitions(spark, location) if v in names})
    spark.catalog.refreshTable(target)
    return sum(r["hits"] for r in found)
