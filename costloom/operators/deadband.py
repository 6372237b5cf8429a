"""Deadband filter that updates a tracked cost only when a purchase deviates by more than a tolerance.

Whether a purchase changes the current cost depends on every earlier change, so no window function can
express this. Aggregations find each product's first two changes, which covers most products. Only the
purchases from the second change onwards go through a short Python loop.

A product too large for one task is still processed in parallel, with exact results. After the first change
in a block, the rest of the block is independent of its initial cost. That first change can only occur at a
running minimum or maximum, and only while all earlier rows could be within tolerance of a single cost. So
each block is reduced to these few candidate first changes (`openings`), the candidates are scanned in order
to find every block's initial cost, and the blocks are then replayed in parallel.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costloom.operators.skew import BLOCK_COL, lookup_join, split_large_groups
from costloom.runtime.scratch import materialize
from costloom.sources.tables import PRODUCT_KEY

_OUTPUT_BATCH_ROWS = 10_000
_ROUNDING_MARGIN = 1 + 1e-9

_OPENING = (
    "purchase_id bigint, cost double, standing double, closing double, moves bigint"
)
_START = f"{BLOCK_COL} int, standing double, moves_before bigint"
_MOVE = "purchase_id bigint, change_no bigint, old_cost double, new_cost double"


def detect_cost_changes(purchases: DataFrame, tolerance: float) -> DataFrame:
    """Return the purchases that change their product's current cost, with `change_no`, `old_cost`, `new_cost`.

    `purchases` must have a positive `cost` and the product's initial cost in the nullable `standing` column.
    """
    df = materialize(purchases.select(*PRODUCT_KEY, "purchase_id", "cost", "standing"))
    first_changes_df = materialize(_next_cost_changes(df, tolerance))
    later_df = df.join(first_changes_df, list(PRODUCT_KEY)).where(
        "purchase_id > move_id"
    )
    later_df = later_df.selectExpr(
        *PRODUCT_KEY, "purchase_id", "cost", "new_cost AS standing"
    )
    replay_df = lookup_join(
        later_df, _next_cost_changes(later_df, tolerance), PRODUCT_KEY, "inner"
    ).where("purchase_id >= move_id")
    first_changes_df = first_changes_df.selectExpr(
        *PRODUCT_KEY,
        "move_id AS purchase_id",
        "1L AS change_no",
        "old_cost",
        "new_cost",
    )
    return first_changes_df.unionByName(
        _further_moves(materialize(replay_df.select(df.columns)), Deadband(tolerance))
    )


def _next_cost_changes(rows: DataFrame, tolerance: float) -> DataFrame:
    """Return each product's first purchase that sets the `standing` cost or falls outside its tolerance."""
    current_cost = F.col("standing")
    changes_df = rows.where(
        current_cost.isNull()
        | (F.abs(F.col("cost") - current_cost) > tolerance * current_cost)
    )
    return changes_df.groupBy(*PRODUCT_KEY).agg(
        F.min("purchase_id").alias("move_id"),
        F.min(current_cost).alias("old_cost"),
        F.min_by("cost", "purchase_id").alias("new_cost"),
    )


def _further_moves(rows: DataFrame, band: Deadband) -> DataFrame:
    block_keys = [*PRODUCT_KEY, BLOCK_COL]
    order_cols = ["purchase_id"]
    small_df, large_df = split_large_groups(rows, PRODUCT_KEY, order_cols)
    blocks_df = small_df.withColumns(
        {BLOCK_COL: F.lit(0), "moves_before": F.lit(1).cast("bigint")}
    )
    if large_df is not None:
        candidates_df = _scan_groups(
            large_df,
            block_keys,
            [*order_cols, "cost", "standing"],
            band.openings,
            _OPENING,
        )
        candidate_cols = [
            BLOCK_COL,
            *order_cols,
            "cost",
            "standing",
            "closing",
            "moves",
        ]
        initial_states_df = _scan_groups(
            candidates_df, PRODUCT_KEY, candidate_cols, band.starts, _START
        )
        blocks_df = blocks_df.unionByName(
            large_df.drop("standing").join(initial_states_df, block_keys)
        )
    return _scan_groups(
        blocks_df,
        block_keys,
        [*order_cols, "cost", "standing", "moves_before"],
        band.replay,
        _MOVE,
    ).drop(BLOCK_COL)


@dataclass(frozen=True)
class Deadband:
    tolerance: float

    def moves(self, current_cost: float | None, cost: float) -> bool:
        return (
            current_cost is None
            or abs(cost - current_cost) > self.tolerance * current_cost
        )

    def replay(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the cost changes within one block. Every input row carries the block's initial state."""
        first_row = next(rows)
        current_cost, change_no = first_row[2:]
        for purchase_id, cost, *_ in chain([first_row], rows):
            if self.moves(current_cost, cost):
                change_no += 1
                yield purchase_id, change_no, current_cost, cost
                current_cost = cost

    def openings(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each candidate for a block's first change, with the resulting final cost and change count."""
        block = list(rows)
        costs = [cost for _, cost, _ in block]
        final_costs = costs.copy()
        change_counts = [1] * len(costs)
        for index, successor in sorted(self._successors(costs).items(), reverse=True):
            final_costs[index], change_counts[index] = (
                final_costs[successor],
                change_counts[successor] + 1,
            )
        min_cost, max_cost = float("inf"), 0.0
        for index, cost in enumerate(costs):
            if not min_cost <= cost <= max_cost:
                min_cost = min(min_cost, cost)
                max_cost = max(max_cost, cost)
                yield *block[index], final_costs[index], change_counts[index]
                if (
                    max_cost * (1 - self.tolerance)
                    > min_cost * (1 + self.tolerance) * _ROUNDING_MARGIN
                ):
                    return

    def _successors(self, costs: Sequence[float]) -> dict[int, int]:
        """Map each row index to the first later row outside the tolerance of its cost, if any."""
        successors: dict[int, int] = {}
        heaps: dict[int, list[tuple[float, int]]] = {1: [], -1: []}
        for index, cost in enumerate(costs):
            for sign, heap in heaps.items():
                while (
                    heap
                    and heap[0][0] < sign * cost
                    and self.moves(costs[heap[0][1]], cost)
                ):
                    successors.setdefault(heapq.heappop(heap)[1], index)
                heapq.heappush(heap, (sign * cost, index))
        return successors

    def starts(self, openings: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the initial cost and the number of prior changes for each block of one product."""
        first_row = next(openings)
        current_cost, prior_changes = first_row[3], 1
        for block_id, candidates in groupby(
            chain([first_row], openings), itemgetter(0)
        ):
            yield block_id, current_cost, prior_changes
            for _, _, cost, _, final_cost, change_count in candidates:
                if self.moves(current_cost, cost):
                    current_cost = final_cost
                    prior_changes = prior_changes + change_count
                    break


def _scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    step: Callable[[Iterator[tuple]], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Stream each group's sorted `values` through `step`, without buffering the group in memory."""
    schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(result_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        groups = groupby(records, lambda row: row[:num_keys])
        results = (
            key + result
            for key, group in groups
            for result in step(row[num_keys:] for row in group)
        )
        for chunk in batched(results, _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    sorted_df = (
        rows.select(*keys, *values)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *values)
    )
    return sorted_df.mapInArrow(process_partition, schema)
