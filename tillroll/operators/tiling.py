"""Block matrix products between two tables, neither of which has to fit in memory.

Each side is hash-partitioned into blocks. A *tile* pairs one left block with one right block and is
processed within one task. A NumPy kernel reduces each tile to a few result rows, so the cross join
is never materialized as Spark rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from tillroll.session import run_concurrently, parallelism

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

_TILE_COL = "_tile"

# Minimum number of cells that justifies the overhead of a separate task.
_CELLS_PER_TASK = 1 << 24

# Target maximum number of right block replicas written by one task.
_COPIES_PER_TASK = 64


@dataclass(frozen=True)
class TileSize:
    """Limits on the expected size of a tile: ``rows`` per side and ``cells`` in total."""

    rows: int = 1 << 15
    cells: int = 1 << 30


@dataclass(frozen=True)
class Grid:
    """A partitioning of two tables into blocks."""

    left_blocks: int
    right_blocks: int

    @classmethod
    def covering(cls, left: DataFrame, right: DataFrame, size: TileSize) -> "Grid":
        """Count the rows of both tables and build their grid with :meth:`for_session`."""
        spark = left.sparkSession
        return cls.for_session(
            spark, *run_concurrently(spark, left.count, right.count), size
        )

    @classmethod
    def for_session(
        cls, spark: SparkSession, left_rows: int, right_rows: int, size: TileSize
    ) -> "Grid":
        """Build a grid for the given row counts and the session's parallelism.

        Larger tiles replicate fewer rows, so tiles are as large as ``size`` allows while every
        core still gets one.
        """
        cells_per_core = math.ceil(left_rows / parallelism(spark)) * right_rows
        max_cells = min(size.cells, max(cells_per_core, _CELLS_PER_TASK))
        return cls.for_rows(left_rows, right_rows, replace(size, cells=max_cells))

    @classmethod
    def for_rows(cls, left_rows: int, right_rows: int, size: TileSize) -> "Grid":
        """Build a grid for the given row counts, with the largest tiles that ``size`` allows."""
        right_block_size = max(1, min(right_rows, size.rows))
        left_block_size = max(1, min(size.cells // right_block_size, size.rows))
        return cls(
            math.ceil(left_rows / left_block_size) or 1,
            math.ceil(right_rows / right_block_size) or 1,
        )

    def spread_left(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Replicate each row of the left table to all tiles of its block."""
        block_id = _hash_bucket(key_cols, self.left_blocks)
        tile_ids = sequence(
            self._tile(block_id, lit(0)),
            self._tile(block_id, lit(self.right_blocks - 1)),
        )
        return df.withColumn(_TILE_COL, explode(tile_ids))

    def spread_right(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Replicate each row of the right table to all tiles of its block."""
        block_id = _hash_bucket(key_cols, self.right_blocks)
        last_tile_id = self._tile(lit(self.left_blocks - 1), block_id)
        num_partitions = min(
            self.left_blocks // _COPIES_PER_TASK, parallelism(df.sparkSession)
        )
        if num_partitions > 1:
            df = df.repartition(num_partitions, *key_cols)
        return df.withColumn(
            _TILE_COL, explode(sequence(block_id, last_tile_id, lit(self.right_blocks)))
        )

    def place(self, pairs: DataFrame, left_key: str, right_key: str) -> DataFrame:
        """Assign each pair to the single tile that contains both its left and right keys."""
        left = _hash_bucket([left_key], self.left_blocks)
        right = _hash_bucket([right_key], self.right_blocks)
        return pairs.withColumn(_TILE_COL, self._tile(left, right))

    def apply(
        self, left: DataFrame, right: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run ``kernel`` on every tile of two tiled tables. One side of a tile may be empty."""
        num_tiles = self.left_blocks * self.right_blocks
        return apply_to_tiles(left, right, _TILE_COL, num_tiles, kernel, schema)

    def apply_per(
        self,
        group_col: str,
        num_groups: int,
        left: DataFrame,
        right: DataFrame,
        kernel: Kernel,
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` as in :meth:`apply`, with a separate grid per id in ``group_col``."""
        num_tiles = self.left_blocks * self.right_blocks
        tile_id = col(group_col) * num_tiles + col(_TILE_COL)
        left = left.withColumn(_TILE_COL, tile_id)
        right = right.withColumn(_TILE_COL, tile_id)
        return apply_to_tiles(
            left, right, _TILE_COL, num_groups * num_tiles, kernel, schema
        )

    def _tile(self, left_block: Column, right_block: Column) -> Column:
        return left_block.cast("bigint") * self.right_blocks + right_block


def _hash_bucket(key_cols: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*key_cols), num_blocks)


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    tile_col: str,
    num_tiles: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Cogroup by ``tile_col`` and run ``kernel`` per tile, distributing tiles evenly over tasks."""
    num_tasks = min(num_tiles, parallelism(left.sparkSession))

    def group_by_tile(df: DataFrame) -> GroupedData:
        with_task = df.withColumn("_task", pmod(tile_col, num_tasks).cast("int"))
        return with_task.repartitionById(num_tasks, "_task").groupBy("_task", tile_col)

    def run_kernel(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return kernel(left_rows, right_rows)

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(run_kernel, schema)
    )
