"""Equi-joins that handle key skew.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
no later step relies on the partitioning. Joins to aggregated tables don't qualify, so hot keys are
detected and salted here.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quayside.operators.columns import quoted
from quayside.operators.sizing import is_small, is_small_when_loaded
from quayside.session import get_hot_key_threshold, get_shuffle_partitions
from quayside.sources.parquet import CODEC
from quayside.sources.scratch import materialize

# Only the most frequent keys are salted, which bounds the broadcast size. Any other key has at most
# 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
_HOT_KEY_SAMPLE_ROWS = 100

# Salt buckets for a key at the threshold. Small buckets limit skew when several hash to the same partition.
_HOT_KEY_SALT_BUCKETS = 8

IS_HOT = "_is_hot"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, with their salt bucket counts in `_slices`.

    Row counts are estimated from a sample. They only affect partitioning, never join results.
    Null is treated like any other key. Returns None if no key is hot.
    """
    spark = df.sparkSession
    threshold = get_hot_key_threshold(spark)
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / threshold)
    n_buckets = ceil(
        least("heat", lit(get_shuffle_partitions(spark))) * _HOT_KEY_SALT_BUCKETS
    )
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(struct(*keys).alias("_key"))
        .agg((count("*") / (fraction * threshold)).alias("heat"))
        .filter(col("heat") > 1)
        .orderBy(desc("heat"))
        .limit(MAX_HOT_KEYS)
        .select("_key", n_buckets.cast("int").alias("_slices"))
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
) -> DataFrame:
    """Repartition a large table by key ahead of an aggregation.

    Map-side aggregation sorts or hashes every input split and spills most of a large one for little
    benefit. It only pays off if a key is hot, in which case the table is returned unchanged. See
    `lookup_join` for `keys_from`.
    """
    if (
        is_small(df)
        or find_hot_keys(df if keys_from is None else keys_from, keys) is not None
    ):
        return df
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def store_hot_keys_apart(
    df: DataFrame, keys: Sequence[str], keys_from: DataFrame
) -> DataFrame:
    """Materialize a table so that each output of `separate_hot_keys` for these keys scans only its own files.

    If any key is hot, `IS_HOT` is added as a partition column. See `lookup_join` for `keys_from`.
    """
    hot_keys = find_hot_keys(keys_from, keys)
    if hot_keys is None:
        return materialize(df, codec=CODEC)
    flagged = (
        _with_salt_counts(df, hot_keys, keys)
        .withColumn(IS_HOT, col("_slices") > 1)
        .drop("_slices")
    )
    return materialize(flagged, [IS_HOT], CODEC)


def separate_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized table into non-hot and hot key rows. The latter is None if no key is hot.

    Non-hot rows are best shuffled directly, while hot rows should be pre-aggregated before the shuffle.
    """
    if IS_HOT in df.columns:
        return df.filter(~col(IS_HOT)).drop(IS_HOT), df.filter(col(IS_HOT)).drop(IS_HOT)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    is_hot = struct(*keys) == col("_key")
    return df.join(broadcast(hot_keys), is_hot, "left_anti"), df.join(
        broadcast(hot_keys), is_hot, "left_semi"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    is_dense: bool = False,
    is_repetitive: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` that has few rows per key.

    A small lookup is broadcast. A large one is shuffled, with the hot keys salted. `how` is 'left'
    or 'inner'. `keys_from` is a table with roughly the same keys as `df` that is cheaper to scan.
    `spread_by` names the columns hashed into the salt; by default all are used, which prevents column pruning.
    `is_dense` tells the size check that the lookup is mostly vectors, and `is_repetitive` that its rows
    may repeat long values, so its in-memory size has to be measured.
    """
    if is_small_when_loaded(lookup) if is_repetitive else is_small(lookup, is_dense):
        return df.join(broadcast(lookup), list(keys), how)
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, keys)
    return _salted_join(
        df,
        lookup,
        keys,
        how,
        hot_keys,
        spread_by=spread_by,
        never_broadcast=is_repetitive,
    )


def group_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe `lookup_join` against a table with one row per group."""
    group_key = struct(*keys)
    lookup = lookup.withColumn("_group", group_key).drop(*keys)
    return lookup_join(
        df.withColumn("_group", group_key), lookup, ["_group"], how
    ).drop("_group")


def fanout_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like `lookup_join`, but for many-to-many joins where either side may be skewed."""
    if is_small_when_loaded(right):
        return left.join(broadcast(right), list(keys), how)
    right = right.dropna(subset=list(keys))
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys)
    return _salted_join(
        left, right, keys, how, left_hot_keys, right_hot_keys, never_broadcast=True
    )


def with_file_row_index(table: DataFrame, name: str) -> DataFrame:
    """Add each row's index within its Parquet file, so that salting also distributes exact duplicates.

    A table that isn't read directly from Parquet has no row index and is returned unchanged.
    """
    try:
        return table.withColumn(name, table.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return table


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: DataFrame | None,
    right_hot_keys: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    never_broadcast: bool = False,
) -> DataFrame:
    """Run an inner or left join, salting each side's hot keys to distribute them across tasks.

    `never_broadcast` forces a sort-merge join, since Spark would size a table of duplicates by its bytes on disk.
    """

    def join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(
            right_df.hint("merge") if never_broadcast else right_df,
            [*keys, *salt_columns],
            how,
        )

    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    salt_columns = []
    if left_hot_keys is not None:
        left = _assign_salt(
            left, left_hot_keys, keys, "_left_salt", spread_by or left.columns
        )
        right = _replicate_across_salts(right, left_hot_keys, keys, "_left_salt").drop(
            "_slices"
        )
        salt_columns.append("_left_salt")
    if right_hot_keys is None:
        return join(left, right).drop(*salt_columns)

    left = _replicate_across_salts(left, right_hot_keys, keys, "_right_salt")
    right = _assign_salt(right, right_hot_keys, keys, "_right_salt", right.columns)
    salt_columns.append("_right_salt")
    joined = join(left, right.withColumn("_matched", lit(True)))
    # A key that is hot on the right always has a match, so drop replicas that hit an empty salt bucket.
    return joined.filter(col("_matched") | (col("_slices") == 1)).drop(
        *salt_columns, "_matched", "_slices"
    )


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = df.join(broadcast(hot_keys), struct(*keys) == col("_key"), "left")
    return joined.drop("_key").fillna({"_slices": 1})


def _assign_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Assign each row to one salt bucket of its key. Hashing the row keeps task retries deterministic."""
    row_hash = xxhash64(*map(quoted, spread_by))
    salt = when(col("_slices") > 1, pmod(row_hash, col("_slices"))).otherwise(0)
    return (
        _with_salt_counts(df, hot_keys, keys)
        .withColumn(salt_column, salt.cast("int"))
        .drop("_slices")
    )


def _replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Replicate each row to every salt bucket of its key."""
    salts = sequence(lit(0), col("_slices") - 1)
    return _with_salt_counts(df, hot_keys, keys).withColumn(salt_column, explode(salts))
