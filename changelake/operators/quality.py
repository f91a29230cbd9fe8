"""Data-quality checks and constraint audits.

The five order checks are computed in one scan: a first aggregate by key
(partial on the map side) feeds a tiny global aggregate, which is then
unpivoted into one row per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.scalars import processing_time
from changelake.spec import TableSpec

# Check names of the order audit, in report order.
CHECK_NAMES = ["total_records", "null_order_ids", "negative_amounts", "future_dates", "duplicate_orders"]
INFORMATIONAL = {"total_records"}


def total_records(df: DataFrame) -> DataFrame:
    """Row count (informational, never a warning)."""
    return df.agg(F.count(F.lit(1)).alias("total_records"))


def null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null."""
    return df.agg(F.count_if(F.col(key).isNull()).alias("null_keys"))


def negative_amounts(df: DataFrame, col: str) -> DataFrame:
    """Rows with an amount strictly below 0; null and zero pass."""
    return df.agg(F.count_if(F.col(col) < 0).alias("negative_amounts"))


def future_dates(df: DataFrame, col: str, at) -> DataFrame:
    """Rows dated strictly after ``at``; null passes."""
    return df.agg(F.count_if(F.col(col) > processing_time(at)).alias("future_dates"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of keys (null counted as one key) seen in more than one row,
    not the number of surplus rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("duplicate_keys")))


def quality_counts(df: DataFrame, key: str, amount: str, date: str, at) -> DataFrame:
    """One row with the five counts (Q1-Q5), from one read of ``df``:
    total rows, null keys, amounts below 0, dates after ``at``, and keys
    (null counted as one key) seen in more than one row."""
    now = processing_time(at)
    per_key = (df.select(key, (F.col(amount) < 0).alias("neg"), (F.col(date) > now).alias("fut"))
               .groupBy(key)
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("neg").alias("neg"), F.count_if("fut").alias("fut")))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_order_ids"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negative_amounts"),
        F.coalesce(F.sum("fut"), F.lit(0)).cast("long").alias("future_dates"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_orders"),
    )


def quality_report(counts: DataFrame, informational: Sequence[str] = tuple(INFORMATIONAL)) -> DataFrame:
    """Unpivot a one-row frame of counts into (check_name, value, warning);
    a check warns when its value exceeds 0, except informational ones."""
    names = counts.columns
    long = counts.unpivot([], names, "check_name", "value")
    return long.select("check_name", F.col("value").cast("long").alias("value"),
                       ((F.col("value") > 0) & ~F.col("check_name").isin(list(informational))).alias("warning"))


def audit_frame(df: DataFrame, at, key: str = "order_id", amount: str = "total_amount",
                date: str = "order_date") -> DataFrame:
    return quality_report(quality_counts(df, key, amount, date, at))


def constraint_violations(df: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Breaches of the declared constraints of one table, one row each:
    primary key (null keys plus rows beyond the first of each repeated key),
    UNIQUE (rows beyond the first of each repeated non-null value), NOT NULL
    and VARCHAR length (Unicode characters).  Repeated rows count."""
    aggs, labels = [], []
    key = spec.key
    aggs.append((F.count(F.lit(1)) - F.count_distinct(key)).alias("pk"))
    labels.append(("primary_key", key, "pk"))
    for i, u in enumerate(spec.unique):
        aggs.append((F.count(u) - F.count_distinct(u)).alias(f"u{i}"))
        labels.append(("unique", u, f"u{i}"))
    for i, c in enumerate(x for x in spec.columns if x.not_null and x.name != key):
        aggs.append(F.count_if(F.col(c.name).isNull()).alias(f"n{i}"))
        labels.append(("not_null", c.name, f"n{i}"))
    for i, c in enumerate(x for x in spec.columns if x.max_length):
        aggs.append(F.count_if(F.length(c.name) > c.max_length).alias(f"l{i}"))
        labels.append(("max_length", c.name, f"l{i}"))
    row = df.agg(*aggs)
    stack = ", ".join(f"'{cn}', '{col}', cast({alias} as bigint)" for cn, col, alias in labels)
    return row.selectExpr(f"stack({len(labels)}, {stack}) as (constraint_name, column_name, violations)") \
              .select(F.lit(table_name).alias("table_name"), "constraint_name", "column_name", "violations")


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str, child_key: str, relation: str) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key.

    The foreign keys are first reduced to their distinct values (a hot key,
    such as a popular product, collapses in the map-side partial step), the
    distinct keys are anti-joined with the parent keys, and the child rows
    are then semi-joined with the orphan keys, a set that adaptive
    execution broadcasts when its measured size is small."""
    keys = child.select(F.col(fk).alias("_fk")).filter(F.col("_fk").isNotNull()).distinct()
    parents = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    orphan_keys = keys.join(parents, F.col("_fk") == F.col("_pk"), "left_anti")
    return (child.select(F.col(child_key).alias("child_key"), F.col(fk).alias("foreign_key"))
            .join(orphan_keys, F.col("foreign_key") == F.col("_fk"), "left_semi")
            .select(F.lit(relation).alias("relation"), "child_key", "foreign_key"))


def item_subtotal_mismatch(items: DataFrame) -> DataFrame:
    """Distinct order lines whose subtotal differs from quantity x unit
    price (exact decimal), or where either side is null."""
    d = items.dropDuplicates()
    expected = (F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("unit_price")).cast(T.DecimalType(21, 2))
    d = d.select("order_item_id", "order_id", "quantity", "unit_price", "subtotal", expected.alias("expected"))
    diff = (F.col("subtotal") - F.col("expected")).cast(T.DecimalType(22, 2))
    return (d.filter(F.col("expected").isNull() | F.col("subtotal").isNull() | (F.col("expected") != F.col("subtotal")))
            .select("order_item_id", "order_id", "quantity", "unit_price", "subtotal", "expected", diff.alias("difference")))


def normalize_email(col) -> F.Column:
    """Trim surrounding white space (Unicode) and lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def email_conflicts(customers: DataFrame) -> DataFrame:
    """E-mail addresses shared by two or more customers once case and
    surrounding white space are ignored: customers, distinct stored
    variants, and whether two customers store the identical text."""
    t = (customers.filter(F.col("email").isNotNull())
         .select(normalize_email("email").alias("normalized_email"), "email", "customer_id")
         .distinct())
    per_text = (t.groupBy("normalized_email", "email")
                .agg(F.count_distinct("customer_id").alias("k")))
    texts = per_text.groupBy("normalized_email").agg(
        F.count(F.lit(1)).alias("variants"), F.max(F.col("k") > 1).alias("exact_duplicate"))
    people = t.groupBy("normalized_email").agg(F.count_distinct("customer_id").alias("customers"))
    return (people.filter(F.col("customers") >= 2).join(texts, "normalized_email")
            .select("normalized_email", "customers", "variants", "exact_duplicate"))


def differences(replica: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compare a replica (one row per key) with its source (one or more
    equally valid rows per key): one row per key and issue.

    The issue is ``missing_in_lake``, ``missing_in_source`` or the name of a
    column whose replicated value none of the source rows holds.  Null equals
    null and nothing else."""
    ours = replica.select(key, F.struct(*columns).alias("_ours"))
    theirs = source.select(key, F.struct(*columns).alias("_theirs"))
    same = [F.bool_or(F.col(f"_ours.{c}").eqNullSafe(F.col(f"_theirs.{c}"))).alias(f"_{i}") for i, c in enumerate(columns)]
    found = ours.join(theirs, key, "full").groupBy(key).agg(
        F.bool_or(F.col("_ours").isNotNull()).alias("_in_lake"), F.bool_or(F.col("_theirs").isNotNull()).alias("_in_source"), *same)
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_{i}"), F.lit(c)) for i, c in enumerate(columns)]))
    issues = (F.when(~F.col("_in_lake"), F.array(F.lit("missing_in_lake")))
              .when(~F.col("_in_source"), F.array(F.lit("missing_in_source"))).otherwise(differing))
    return found.select(key, F.explode(issues).alias("issue"))
