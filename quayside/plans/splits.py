"""Split port calls into training, validation and test sets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from quayside.functions.numbers import integer_divide
from quayside.operators.numbering import shuffle_rows
from quayside.plans.calls import get_call_keys_with_cargo
from quayside.schema import CALL_ID, CALL_KEY, YEAR, Tables

SEED = 42
TRAIN_PERCENT = 80
VALIDATION_PERCENT = 10

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
REFIT = "refit"

# Maps each selectable set to the splits it contains. Final models are trained on `refit`.
SPLIT_SETS = {
    TRAIN: (TRAIN,),
    VALIDATION: (VALIDATION,),
    TEST: (TEST,),
    REFIT: (TRAIN, VALIDATION),
}


def in_split_set(name: str) -> Column:
    """Return a predicate that matches rows in the named set."""
    return col(SPLIT).isin(*SPLIT_SETS[name])


def assign_exact_split(calls: DataFrame, seed: int = SEED) -> DataFrame:
    """Randomly split calls from all years 80/10/10, adding `row_no`, `split` and `in_refit`.

    The training and validation sizes are rounded down, and the remainder goes to the test set.
    """
    n_train = integer_divide(col("n_rows") * TRAIN_PERCENT, 100)
    n_validation = integer_divide(col("n_rows") * VALIDATION_PERCENT, 100)
    return (
        shuffle_rows(calls, [YEAR, CALL_ID], seed)
        .withColumn(SPLIT, _split_for_position(col("row_no"), n_train, n_validation))
        .withColumn("in_refit", in_split_set(REFIT))
        .drop("n_rows")
    )


def assign_hash_split(calls: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a roughly 80/10/10 `split` by hashing the call id, so assignments stay stable as new data arrives."""
    hash_bucket = pmod(xxhash64(lit(seed), CALL_ID), lit(100)) + 1
    return calls.withColumn(
        SPLIT, _split_for_position(hash_bucket, TRAIN_PERCENT, VALIDATION_PERCENT)
    )


def with_exact_split(calls: DataFrame, tables: Tables, seed: int = SEED) -> DataFrame:
    """Filter to calls with cargo and add their exact `split`. Only the keys are shuffled to assign it."""
    return calls.join(
        assign_exact_split(get_call_keys_with_cargo(tables), seed).select(
            *CALL_KEY, SPLIT
        ),
        CALL_KEY,
    )


def find_leaked_calls(split_calls: DataFrame) -> DataFrame:
    """Find held-out calls whose id is in the training set under another year, with the earliest `train_year`."""
    train_year = F.min(when(in_split_set(TRAIN), col(YEAR))).over(
        Window.partitionBy(CALL_ID)
    )
    calls_with_train_year = split_calls.select(
        YEAR, CALL_ID, SPLIT, train_year.alias("train_year")
    )
    return calls_with_train_year.filter(
        ~in_split_set(TRAIN) & col("train_year").isNotNull()
    )


def _split_for_position(
    position: Column, n_train: Column | int, n_validation: Column | int
) -> Column:
    return (
        when(position <= n_train, TRAIN)
        .when(position <= n_train + n_validation, VALIDATION)
        .otherwise(TEST)
    )
