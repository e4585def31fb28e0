"""Skew-safe joins, sorts, ranks, lags and running sums for data dominated by a few markets.

A window function shuffles each group into a single task. That is the cheapest plan for a typical
market, but does not scale to one with millions of states or files. These operators count the rows per
group first, then use a plain window for non-skewed markets and an exact plan that distributes each
group across many tasks for skewed markets. Both plans return the same rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName
from tillscope.functions.numbers import null_to_zero
from tillscope.storage import materialize

MAX_TASK_ROWS_SETTING = "spark.tillscope.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 250_000

PARTITION_ROWS_SETTING = "spark.tillscope.partitionRows"
DEFAULT_PARTITION_ROWS = 500_000
# Above this partition count, Spark also sorts and spills shuffle data on the map side.
_UNSORTED_PARTITIONS = 200

Transform = Callable[[DataFrame], DataFrame]


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should process."""
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)))


def find_skewed_markets(group_keys_df: DataFrame) -> DataFrame:
    """Return the ``market_id`` of each group whose row count exceeds :func:`get_max_task_rows`.

    ``group_keys_df`` contains only the grouping columns, including ``market_id``. It is counted in a
    separate job, so it should come from a materialized table rather than an expensive transformation.
    """
    group_counts = group_keys_df.groupBy(*group_keys_df.columns).count()
    return group_counts.filter(
        F.col("count") > get_max_task_rows(group_keys_df.sparkSession)
    ).select("market_id")


def transform_by_market_skew(
    frame: DataFrame, group_keys_df: DataFrame, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to all markets from :func:`find_skewed_markets` and ``ordinary`` to the rest."""
    skewed_markets = find_skewed_markets(group_keys_df)
    if skewed_markets.isEmpty():
        return ordinary(frame)
    skewed_markets = broadcast_if_small(skewed_markets.distinct())
    non_skewed_df, skewed_df = (
        skew_join(frame, skewed_markets, ["market_id"], how).select(*frame.columns)
        for how in ("anti", "semi")
    )
    return ordinary(non_skewed_df).unionByName(hot(skewed_df))


def get_repartition_args(spark: SparkSession, row_count: int) -> list[int]:
    """Return ``[num_partitions]`` to pass to ``repartition``, or an empty list to let Spark choose.

    Spark sizes tasks by compressed bytes. Fact rows compress to a few bytes each, so one task would get
    millions of rows to sort or hash. Raising the session's shuffle partitions allows higher counts.
    """
    required_partitions = math.ceil(
        row_count
        / int(spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)))
    )
    max_partitions = max(
        _UNSORTED_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        [
            max(
                min(required_partitions, max_partitions),
                spark.sparkContext.defaultParallelism,
            )
        ]
        if required_partitions > 1
        else []
    )


def repartition_for_aggregation(
    frame: DataFrame, partitions: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Repartition before a high-cardinality aggregation that would exhaust the scan task's memory.

    Keys are salted with the source partition ID, so duplicates are still partially aggregated in parallel.
    """
    salted_df = frame.withColumn("_source", F.spark_partition_id())
    return salted_df.repartition(*partitions, *keys, "_source").drop("_source")


def skew_join(
    frame: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a skewed key of ``frame`` across tasks.

    Spark skips this optimization if ``other`` is aggregated on the join keys, or if a downstream step could
    reuse the join's partitioning. Adding a hash to the join keys prevents both. Only the first key is
    hashed, so the value repeats across rows and adds almost nothing to the compressed shuffle size.
    """
    key_hash = F.xxhash64(F.col(keys[0]).cast(frame.schema[keys[0]].dataType))
    left, right = (df.withColumn("_key_hash", key_hash) for df in (frame, other))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def filter_by_market(
    frame: DataFrame, markets: DataFrame, condition: Column, how: str = "left_semi"
) -> DataFrame:
    """Keep rows that satisfy ``condition`` against their market's row in ``markets``; ``left_anti`` inverts this.

    ``markets`` has one row per market, which stays broadcastable at sizes where one row per key would not.
    Once it is too large to broadcast, the hash enables skew handling as in :func:`skew_join`.
    """
    left_key, right_key = (
        F.col(name).cast(frame.schema["market_id"].dataType)
        for name in ("market_id", "_market_id")
    )
    same_market = (left_key == right_key) & (
        F.xxhash64(left_key) == F.xxhash64(right_key)
    )
    return frame.join(
        markets.withColumnRenamed("market_id", "_market_id"),
        same_market & condition,
        how,
    )


def sort_with_salt(
    frame: DataFrame, order_by: Sequence[ColumnOrName], merge_small: bool = True
) -> DataFrame:
    """Sort globally, adding a salt so that rows with equal sort keys can span multiple partitions.

    AQE coalesces small partitions, which reduces the output file count. Partitions full of duplicates
    also look small because they compress well; pass ``merge_small=False`` to disable coalescing.
    """
    partition_args = (
        []
        if merge_small
        else [int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
    )
    salted_df = frame.withColumn("_source", F.spark_partition_id())
    return (
        salted_df.repartitionByRange(*partition_args, *order_by, "_source")
        .sortWithinPartitions(*order_by)
        .drop("_source")
    )


def broadcast_if_small(
    frame: DataFrame, materialize_fn: Transform = materialize
) -> DataFrame:
    """Materialize and count a join input of unbounded size, and broadcast it only if it fits in one task.

    Spark's size estimate for a derived table is too imprecise to avoid shuffling the other side. Above the
    row limit, a sort-merge join is used. Jobs pass their own ``stage`` function as ``materialize_fn``.
    """
    materialized_df = materialize_fn(frame)
    return materialized_df.hint(
        "broadcast"
        if materialized_df.count() <= get_max_task_rows(frame.sparkSession)
        else "merge"
    )


def already_stored(frame: DataFrame) -> DataFrame:
    """Return ``frame`` unchanged. Pass this to :func:`broadcast_if_small` for inputs that are cheap to re-read."""
    return frame


def repartition_small_scan(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan of expensive rows that would leave cores idle. Larger scans are unchanged.

    Spark divides a few small files into one split per core, but most of those splits contain no row group.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    is_small = (
        frame.rdd.getNumPartitions() <= parallelism
        and len(frame.inputFiles()) < parallelism
    )
    return frame.repartition(parallelism, key) if is_small else frame


def top_n_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Safe for groups of any size: Spark plans this pattern as a ``WindowGroupLimit``, so each task keeps
    only its local top ``n`` rows per group before the shuffle.
    """
    ranked_df = frame.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


@dataclass(frozen=True)
class SkewSafeWindow:
    """Window functions over ordered groups of any size. Each mapping is from output column to source column.

    Attributes:
        keys: Columns to partition by, including ``market_id``.
        order: Sort order within each group.
        position: Name of the 1-based row number column.
        lags: Lagged values, given as ``(source, offset)``. A negative offset gives a lead.
        firsts: Values from the group's first row.
        running_sums: Cumulative sums up to and including the current row.
        totals: Sums over the whole group.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    position: str = "position"
    lags: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    firsts: Mapping[str, str] = field(default_factory=dict)
    running_sums: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)

    def add_to(self, frame: DataFrame, group_keys_df: DataFrame) -> DataFrame:
        """Add the window columns to ``frame``. See :func:`find_skewed_markets` for ``group_keys_df``."""
        return transform_by_market_skew(
            frame, group_keys_df, self._in_one_window, self._in_blocks
        )

    def _in_one_window(self, frame: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        running_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return frame.withColumns(
            {self.position: F.row_number().over(group_window).cast("long")}
            | {
                name: F.lag(source, offset).over(group_window)
                for name, (source, offset) in self.lags.items()
            }
            | {
                name: F.first(source).over(running_window)
                for name, source in self.firsts.items()
            }
            | {
                name: null_to_zero(F.sum(source).over(running_window))
                for name, source in self.running_sums.items()
            }
            | {
                name: F.sum(source).over(full_window)
                for name, source in self.totals.items()
            }
        )

    def _in_blocks(self, frame: DataFrame) -> DataFrame:
        """Split each group into blocks of consecutive rows and evaluate the window functions per block."""
        numbered_df = self._numbered(frame)
        block_size = get_max_task_rows(frame.sparkSession)

        def get_block_id(offset: int) -> Column:
            return F.floor((F.col(self.position) + offset) / block_size)

        blocks_df = result = numbered_df.withColumn("_block", get_block_id(0))
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(self.position)
        if self.lags:
            # Replicate rows near a block boundary into the neighbouring blocks whose lags or leads need them.
            offsets = [0, *(offset for _, offset in self.lags.values())]
            target_blocks = F.sequence(
                get_block_id(min(offsets)), get_block_id(max(offsets))
            )
            result = (
                numbered_df.withColumn("_block", F.explode(target_blocks))
                .withColumns(
                    {
                        name: F.lag(*lag_args).over(block_window)
                        for name, lag_args in self.lags.items()
                    }
                )
                .filter(F.col("_block") == get_block_id(0))
            )
        if self.firsts or self.running_sums or self.totals:
            result = result.join(
                self._carried_into_blocks(blocks_df), [*self.keys, "_block"], "left"
            )
        for name, source in self.running_sums.items():
            result = result.withColumn(
                name,
                null_to_zero(name) + null_to_zero(F.sum(source).over(block_window)),
            )
        return result.drop("_block")

    def _numbered(self, frame: DataFrame) -> DataFrame:
        """Number each group's rows with one distributed sort, offsetting by its row count in earlier partitions."""
        id_columns = {
            "_slice": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id(),
        }
        sorted_df = materialize(
            sort_with_salt(
                frame, [*self.keys, *self.order], merge_small=False
            ).withColumns(id_columns)
        )
        partition_stats = sorted_df.groupBy(*self.keys, "_slice").agg(
            F.count("*").alias("_size"), F.min("_row").alias("_first_row")
        )
        preceding_count = F.sum("_size").over(
            Window.partitionBy(*self.keys).orderBy("_slice")
        ) - F.col("_size")
        offsets_df = partition_stats.select(
            *self.keys,
            "_slice",
            (preceding_count - F.col("_first_row") + 1).alias("_shift"),
        )
        return skew_join(sorted_df, offsets_df, [*self.keys, "_slice"]).select(
            *frame.columns, (F.col("_row") + F.col("_shift")).alias(self.position)
        )

    def _carried_into_blocks(self, blocks_df: DataFrame) -> DataFrame:
        """Return one row per block with the group's first values and totals, and the sums of preceding blocks."""
        block_aggregates = blocks_df.groupBy(*self.keys, "_block").agg(
            *[
                F.min_by(source, self.position).alias(name)
                for name, source in self.firsts.items()
            ],
            *[
                F.sum(source).alias(name)
                for name, source in {**self.running_sums, **self.totals}.items()
            ],
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_block")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return block_aggregates.withColumns(
            {name: F.first(name).over(group_window) for name in self.firsts}
            | {name: F.sum(name).over(preceding_window) for name in self.running_sums}
            | {name: F.sum(name).over(full_window) for name in self.totals}
        )
