"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest hashes of a text's distinct shingles.  Two
sketches estimate how much the texts share, one alone how many distinct
shingles there are, and sketches of parts merge into the sketch of the whole.
Everything is built from SQL functions, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hashes per sketch; the error of an estimated resemblance is about 1 / sqrt(K).
K = 128
SHINGLE = 5


def with_sketch(df: DataFrame, text: str, name: str, k: int = K, shingle: int = SHINGLE) -> DataFrame:
    """``df`` with the sketch of a text column: ascending hashes (array<bigint>).

    Words are runs of letters and digits in lower case.  A text of fewer words than a shingle is one
    shingle; a null or wordless text has an empty sketch."""
    words, hashes = f"__{name}_words", f"__{name}_hashes"
    h = F.col(hashes)
    starts = F.size(h) - (shingle - 1)
    # Shingles as rows of equal slices of the word hashes, shifted by one word each.
    rows = F.arrays_zip(*[F.slice(h, i + 1, F.greatest(starts, F.lit(0))).alias(f"w{i}") for i in range(shingle)])
    found = (F.when(F.size(h) == 0, F.array().cast("array<bigint>")).when(starts <= 0, F.array(F.xxhash64(h)))
             .otherwise(F.transform(rows, lambda r: F.xxhash64(r))))
    return (df.withColumn(words, F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"))
            .withColumn(hashes, F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))
            .withColumn(name, smallest(found, k)).drop(words, hashes))


def smallest(hashes: Column, k: int = K) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return smallest(F.concat(a, b), k)


def merge_parts(df: DataFrame, keys: list[str], sketch: str, k: int = K) -> DataFrame:
    """One sketch per group from the sketches of its parts.  Ranks are cut to k before the shuffle, so a group
    may have any number of parts.  A group whose parts are all empty or null has an empty sketch."""
    hashes = df.select(*keys, F.explode_outer(sketch).alias("hash")).distinct()
    ranked = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last("hash")))).where(F.col("rank") <= k)
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(sketch))


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    place = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / place)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both, 0 to 1; 1 for two empty sketches."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 if a is empty."""
    both = merge(a, b, k)
    share = resemblance(a, b, k) * distinct_shingles(both, k) / distinct_shingles(a, k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), share))


def to_text(sketch: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
