"""Target selection and label preparation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quayside.operators.columns import existing_columns
from quayside.schema import DURATIONS, missing_flag

TARGET = "target"
LABEL = "label"


def select_targets(
    requested: Iterable[str], available: Sequence[str] = DURATIONS
) -> list[str]:
    """Return the requested targets that exist, deduplicated, or all available targets if none match."""
    return [name for name in dict.fromkeys(requested) if name in available] or list(
        available
    )


def mask_imputed_durations(calls: DataFrame) -> DataFrame:
    """Reset imputed durations to null so that models don't train on them."""
    flagged_columns = [
        name
        for name in existing_columns(calls, DURATIONS)
        if missing_flag(name) in calls.columns
    ]
    masked_columns = {
        name: when(col(missing_flag(name)) == 0, col(name)) for name in flagged_columns
    }
    return calls.withColumns(masked_columns).drop(*map(missing_flag, flagged_columns))


def unpivot_labels(
    calls: DataFrame, id_columns: Sequence[str], requested: Iterable[str] = ()
) -> DataFrame:
    """Unpivot to one row per observed duration, with `id_columns`, `target` and `label`."""
    targets = select_targets(requested, existing_columns(calls, DURATIONS))
    return (
        mask_imputed_durations(calls)
        .unpivot(list(id_columns), targets, TARGET, LABEL)
        .filter(col(LABEL).isNotNull())
    )
