"""Scalable window operations over ordered sequences of any length.

A standard window function processes a whole sequence in one task. This module splits it into consecutive
blocks instead: windows run within blocks in parallel, each block is aggregated to one summary row, and
a window over those summaries computes the values that carry across block boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.workspace import checkpointed

BLOCK_COLUMN = "block"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Sequences:
    """Window specification for sequences partitioned by the non-null columns `keys` and sorted by `order`.

    `block` is a SQL expression that must be non-decreasing in that order, with a bounded number of rows
    per value. If Spark can infer that it is non-nullable, rows and block summaries share one scan.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str

    @classmethod
    def numbered(
        cls, keys: tuple[str, ...], order: tuple[str, ...], span: int
    ) -> "Sequences":
        """Define blocks of `span` consecutive values of the first sort column, which must be an integer."""
        return cls(keys, order, f"coalesce({order[0]} div {span}, 0)")

    @classmethod
    def ranged(
        cls, rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]
    ) -> tuple["Sequences", DataFrame]:
        """Return a specification and `rows` range-partitioned into blocks. The sort order must have no ties.

        Range sampling takes an extra pass over `rows`, so they should be materialized or cheap to compute.
        """
        partitioned_rows = rows.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
        return cls(keys, order, BLOCK_COLUMN), checkpointed(partitioned_rows)

    def split(self, rows: DataFrame) -> DataFrame:
        keyed_rows = rows.where(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))
        return keyed_rows.withColumn(BLOCK_COLUMN, F.expr(self.block))

    def summarise(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Return one row per block with the named SQL aggregates."""
        return rows.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )

    def inherit(
        self, rows: DataFrame, summaries: DataFrame, **expressions: str
    ) -> DataFrame:
        """Evaluate the SQL `expressions` on the block summaries and join the results to each block's rows."""
        block_values = summaries.selectExpr(
            *self.keys,
            BLOCK_COLUMN,
            *(f"{sql} AS {name}" for name, sql in expressions.items()),
        )
        return rows.join(block_values, [*self.keys, BLOCK_COLUMN])

    def with_positions(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number per sequence as `output_column`. Rows must already be assigned to blocks."""
        with_offsets = self.inherit(
            rows,
            self.summarise(rows, n="count(*)"),
            **{output_column: f"sum(n) {self.over_blocks()} - n"},
        )
        return with_offsets.withColumn(
            output_column, F.expr(f"{output_column} + row_number() {self.over_rows()}")
        ).drop(BLOCK_COLUMN)

    def over_rows(self, frame: str = "") -> str:
        """Build the OVER clause for a block's ordered rows. The default frame ends at the current row."""
        return f"OVER (PARTITION BY {', '.join(self.keys)}, {BLOCK_COLUMN} ORDER BY {', '.join(self.order)} {frame})"

    def over_blocks(self, frame: str = "") -> str:
        """Build the OVER clause for a sequence's ordered block summaries. The default frame ends at the current block."""
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {BLOCK_COLUMN} {frame})"
