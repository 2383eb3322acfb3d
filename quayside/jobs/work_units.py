"""Embed a text column of a table that has no primary key, in resumable work units."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    monotonically_increasing_id,
    shiftright,
    when,
)
from pyspark.sql.types import ArrayType, FloatType

from quayside.embedding.encoder import (
    Encoder,
    encode_distinct,
    get_encoder_metadata,
    look_up_vectors,
    require_same_encoder,
)
from quayside.operators.numbering import cut_into_chunks, running_total
from quayside.schema import item_vector
from quayside.session import map_concurrently
from quayside.sources import files
from quayside.sources.marked_table import MarkedTable
from quayside.sources.parquet import read_table, write_table

UNIT = "unit_no"
_POSITION = "_position"

# Number of low bits in which `monotonically_increasing_id` stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33

# Rows whose positions differ only in this many low bits share a partition, to avoid writing many small files.
_RUN_BITS = 13


class _Span(NamedTuple):
    first: int
    last: int


@dataclass(frozen=True)
class UnitEmbedding:
    """A resumable job that writes all columns of a table along with the embedding of one text column.

    The first run snapshots the input, assigns each row a position, and splits the positions into units
    whose sizes differ by at most one. This preserves duplicate rows and gives later runs the same units
    even if the source has changed.
    """

    spark: SparkSession
    folder: str
    text_column: str
    n_units: int = 50
    units_per_commit: int = 10

    @property
    def _input_path(self) -> str:
        return f"{self.folder}/input"

    @property
    def _output(self) -> MarkedTable:
        return MarkedTable(self.spark, f"{self.folder}/embedded", UNIT)

    def run(
        self, df: DataFrame, encoder: Encoder, last_unit: int | None = None
    ) -> list[int]:
        """Embed the pending units, up to `last_unit` if given, and return their numbers.

        Raises an error if the finished units were embedded with a different encoder.
        """
        spans = self._spans(df)
        finished = self._output.finished()
        require_same_encoder(encoder, finished.values(), self.folder)
        pending = [
            unit
            for unit in spans
            if unit not in finished and (last_unit is None or unit <= last_unit)
        ]
        if not pending:
            return []
        vectors = encode_distinct(
            self._rows_of(pending, spans), [self.text_column], encoder
        )
        run_no = self._output.next_run_no()
        metadata = get_encoder_metadata(encoder)

        def commit_units(units: Sequence[int]) -> None:
            batch = self._spread(
                self._rows_of(units, spans),
                spans[units[0]].first,
                spans[units[-1]].last,
            )
            embedded = look_up_vectors(
                batch, vectors, {self.text_column: item_vector(self.text_column)}
            )
            self._output.write(embedded.drop(_POSITION), units, run_no, **metadata)

        starts = range(0, len(pending), self.units_per_commit)
        map_concurrently(
            self.spark,
            commit_units,
            [pending[start : start + self.units_per_commit] for start in starts],
            3,
        )
        return pending

    def read(self) -> DataFrame:
        """Read the rows of the finished units, with their embedding, `unit_no` and `run_no`."""
        schema = read_table(self.spark, self._input_path).drop(_POSITION).schema
        return self._output.read(
            schema.add(item_vector(self.text_column), ArrayType(FloatType())).add(
                UNIT, "integer"
            )
        )

    def _rows_of(self, units: Sequence[int], spans: dict[int, _Span]) -> DataFrame:
        position = col(_POSITION)
        unit_no = coalesce(
            *(when(position.between(*spans[unit]), unit) for unit in units)
        )
        in_range = position.between(spans[units[0]].first, spans[units[-1]].last)
        return (
            read_table(self.spark, self._input_path)
            .filter(in_range)
            .withColumn(UNIT, unit_no)
        )

    def _spread(
        self, df: DataFrame, first_position: int, last_position: int
    ) -> DataFrame:
        """Repartition in contiguous runs if the rows span fewer input partitions than there are cores."""
        n_cores = self.spark.sparkContext.defaultParallelism
        if (last_position - first_position) >> _ROW_OFFSET_BITS >= n_cores:
            return df
        return df.repartition(n_cores, shiftright(_POSITION, _RUN_BITS))

    def _spans(self, df: DataFrame) -> dict[int, _Span]:
        """Return the first and last position of each unit, snapshotting the input if not already done."""
        if files.read_completion_marker(self.spark, self._input_path) is None:
            snapshot = write_table(
                df.withColumn(_POSITION, monotonically_increasing_id()),
                self._input_path,
            )
            numbered = _number_positions(snapshot)
            spans = (
                cut_into_chunks(numbered, self.n_units)
                .groupBy("chunk_no")
                .agg(F.min(_POSITION), F.max(_POSITION))
            )
            files.write_completion_marker(
                self.spark, self._input_path, units=sorted(spans.collect())
            )
        units = files.read_completion_marker(self.spark, self._input_path)["units"]
        return {unit: _Span(first, last) for unit, first, last in units}


def _number_positions(frozen: DataFrame) -> DataFrame:
    """Return each position with `row_no` and `n_rows`. Positions are contiguous per task, so only counts are shuffled."""
    position = col(_POSITION)
    positions = frozen.select(
        position, shiftright(position, _ROW_OFFSET_BITS).alias("task")
    )
    task_counts = running_total(
        positions.groupBy("task").count(), col("count"), col("task"), ["task"]
    )
    row_no = col("running") - col("count") + position % (1 << _ROW_OFFSET_BITS) + 1
    numbered = positions.join(broadcast(task_counts), "task")
    return numbered.select(
        position, row_no.alias("row_no"), col("total").alias("n_rows")
    )
