"""Many-to-one joins that tolerate heavily skewed join keys."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.session import get_shuffle_partitions

# Less frequent keys are left to Spark's adaptive skew join.
MAX_HOT_KEYS = 256
# Counters per task in the frequent-items sketch; keeps its error below 0.05% of the row count.
_SKETCH_COUNTERS = 8192
# Per-task sketches are merged in this many groups, so that no single task merges them all.
_SKETCH_GROUPS = 256
# Salt buckets are hashed to partitions, so they must be small for collisions to even out.
_SALTS_PER_PARTITION = 32
# Spark estimates size from compressed files. An in-memory hash table is larger by about this factor.
_SIZE_INFLATION_FACTOR = 16
# Bloom filter size in 64-bit words, which also caps the number of rows broadcast.
_SIEVE_WORDS = 1_000_000


def semi_join(table: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of a large table whose join key occurs in `keys_df`.

    An outer join cannot broadcast its preserved side. Applying this first lets Spark broadcast
    the keys if there are few, which avoids shuffling the table.
    """
    return table.join(keys_df.select(*on).distinct(), list(on), "left_semi")


def split_by_candidate_keys(
    table: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without a shuffle, into rows whose key may be in `keys_df` and the rest.

    Only the first part then needs to be joined. It contains every row with a matching key, null
    included, and no key appears in both parts. The keys are broadcast as a fixed-size Bloom
    filter, so the false positive rate grows with the number of keys.
    """
    if fits_broadcast(table):
        return table, table.limit(0)
    key_hash = F.xxhash64(F.col(key).try_cast(table.schema[key].dataType))
    word_index = F.pmod(key_hash, _SIEVE_WORDS)
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = table.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_candidate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(is_candidate).select(*table.columns), joined.filter(
        ~is_candidate
    ).select(*table.columns)


def fits_broadcast(rows: DataFrame, inflation: int = 1) -> bool:
    """Check whether the estimated size of `rows` times `inflation` fits the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    threshold //= inflation
    return (
        threshold > 0
        and rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def hint_merge_unless_small(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting, unless the table is small in memory."""
    return (
        table if fits_broadcast(table, _SIZE_INFLATION_FACTOR) else table.hint("merge")
    )


def find_hot_keys(rows: DataFrame, key: Column, num_partitions: int) -> dict[int, int]:
    """Find the integer keys that would fill over half of one of `num_partitions` equal partitions.

    Returns the number of salt buckets for each key. Uses a single pass with a fixed-size sketch
    and returns at most `MAX_HOT_KEYS` keys.
    """
    top_k = F.call_function(
        "approx_top_k", key, F.lit(MAX_HOT_KEYS), F.lit(_SKETCH_COUNTERS)
    )
    sketches = rows.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.count("*"), top_k
    )
    total, counts = 0, Counter()
    for _, row_count, top_keys in sketches.collect():
        total += row_count
        counts.update(dict(top_keys))
    fill_ratios = {
        value: num_partitions * n / total
        for value, n in counts.most_common(MAX_HOT_KEYS)
    }
    return {
        value: math.ceil(ratio * _SALTS_PER_PARTITION)
        for value, ratio in fill_ratios.items()
        if ratio > 0.5
    }


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `dimension`, salting hot keys to avoid skew.

    Use this when individual fact rows are needed; if counts are enough, aggregate first. Spark
    broadcasts a dimension within its size threshold automatically. For a larger one, the facts of
    each hot key are salted with a hash of `spread_by`, which is deterministic across task retries,
    and only the hot keys' dimension rows are replicated.

    Args:
        on: Join key columns, which together must be unique in `dimension`.
        spread_by: A column of `facts` with many distinct values per key, such as the row id.
        how: 'inner' or 'left'.
        like: A proxy DataFrame for hot key detection, if `facts` is expensive to compute twice.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"lookup joins 'inner' or 'left', not {how!r}")
    fact_key, hot_keys = F.xxhash64(*on), {}
    if not fits_broadcast(dimension):
        num_partitions = get_shuffle_partitions(facts.sparkSession)
        hot_keys = find_hot_keys(
            facts if like is None else like, fact_key, num_partitions
        )
    if not hot_keys:
        return facts.join(dimension, list(on), how)

    def get_salt_count(key: Column) -> Column:
        salt_counts = F.map_from_arrays(
            F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
        )
        return F.when(key.isin(*hot_keys), F.element_at(salt_counts, key)).otherwise(1)

    # Cast first: equal values only have the same hash if they have the same type.
    dimension_key = F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    salts = F.sequence(F.lit(0), get_salt_count(dimension_key) - 1)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(spread_by), get_salt_count(fact_key))
    )
    salted_dimension = dimension.withColumn("_salt", F.explode(salts))
    return salted_facts.join(salted_dimension, [*on, "_salt"], how).drop("_salt")
