"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

The mixture is a sequence of slots, each holding one block of rows from a single source. Block j (zero-based)
of a source with weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot
is assigned the released block with the earliest deadline. After any t slots, every source has therefore been
allocated more than w * t - 1 and fewer than w * t + 1 blocks.

Weights are never rounded. Each task computes a chunk of the schedule from the weights alone, and rows are
assigned to slots by joining to the schedule on a block index derived from their rank.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costloom.errors import InputError
from costloom.llm.frames import (
    ddl_to_arrow_schema,
    pack_docs,
    materialize_join_side,
    unpack_docs,
)
from costloom.runtime.scratch import materialize

BLOCK_ROWS = 8

# Limits the size of the broadcast table, which has one row per source.
MAX_SOURCES = 50_000

# Minimum number of slots per scheduling chunk.
_SLOTS_PER_CHUNK = 1 << 14

# Each source is ranked in hash buckets of about this many rows, regardless of its size.
_RANGE_ROWS = 256
_MAX_RANGES = 1 << 20

_SOURCE_SCHEMA = (
    "name string, number int, weight double, supply bigint, demand bigint, ranges int"
)
_SLOT_SCHEMA = "slot bigint, number int, block bigint, release bigint, deadline bigint"


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to the smallest integers with exactly the same ratios, however large the result."""
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights) or not any(
        weights
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be above zero"
        )
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight * period / total) for weight in exact_weights]


def pfair_schedule(
    shares: Sequence[int], start: int, stop: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (slot, source index, block index, release, deadline) for each slot in [`start`, `stop`).

    Deadline ties are broken by the lowest source index.

    Slots before `start` are replayed only from the earliest release of a block that is not due by `start`.
    For older blocks only the number pending at that point matters, so those due first are treated as scheduled.
    """
    period = sum(shares)
    active_sources = [source for source, share in enumerate(shares) if share]

    def next_release(source: int) -> int:
        return block_counts[source] * period // shares[source]

    def next_deadline(source: int) -> int:
        return -(-(block_counts[source] + 1) * period // shares[source])

    block_counts = [start * share // period for share in shares]
    replay_start = min(map(next_release, active_sources))
    block_counts = [replay_start * share // period for share in shares]
    lagging_sources = (
        source for source in active_sources if next_release(source) < replay_start
    )
    for source in sorted(lagging_sources, key=next_deadline)[
        : replay_start - sum(block_counts)
    ]:
        block_counts[source] += 1

    release_queue = sorted((next_release(source), source) for source in active_sources)
    ready_queue = []
    for slot in range(replay_start, stop):
        while release_queue and release_queue[0][0] <= slot:
            release, source = heapq.heappop(release_queue)
            heapq.heappush(ready_queue, (next_deadline(source), source, release))
        deadline, source, release = heapq.heappop(ready_queue)
        if slot >= start:
            yield slot, source, block_counts[source], release, deadline
        block_counts[source] += 1
        heapq.heappush(release_queue, (next_release(source), source))


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source_col: str = "source",
    total_rows: int | None = None,
    block_rows: int = BLOCK_ROWS,
    temperature: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Assign the rows of `docs` to positions in a mixture of `total_rows` rows (default: the input row count).

    `weights` are relative and apply to row counts; mix packed sequences to weight by tokens. By default a
    source's weight is its size to the power 1 / `temperature`, which flattens the natural distribution. Each
    source is shuffled using `seed`. An exhausted source restarts, so its rows appear once per `epoch`.

    Adds `selected`, the source's `target_weight`, `epoch`, the row's `block` within its source, that block's
    `release`, `deadline` and `slot`, and the row's `position`. All indices are zero-based. Unused rows, such as
    those of a source without a weight, appear once with `selected` set to false and null scheduling columns.
    A weighted source can receive no blocks only if its target for the whole mixture is less than one block.

    A null source is treated as a separate source, keyed by None. Ids and texts only determine the shuffle order,
    so null, empty and duplicate values get no special handling. Empty input returns an empty DataFrame.
    Otherwise, raises InputError if a weighted source has no rows or there are more than MAX_SOURCES sources.
    """
    if block_rows < 1:
        raise ValueError("a block needs at least one row")
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    packed = pack_docs(
        docs,
        F.col(source_col).cast("string").alias("source"),
        shuffle_key.alias("shuffled"),
    )
    row_counts = _count_rows_by_source(packed)
    if weights is None:
        weights = {
            name: count ** (1 / temperature) for name, count in row_counts.items()
        }
    if row_counts and (
        missing_sources := [
            name
            for name, weight in weights.items()
            if weight and name not in row_counts
        ]
    ):
        raise InputError(f"no rows for the weighted sources {missing_sources}")
    shares = (
        to_integer_shares([weights.get(name, 0) for name in row_counts])
        if row_counts
        else []
    )
    period = sum(shares) or 1
    total_rows = sum(row_counts.values()) if total_rows is None else total_rows

    slots = materialize(_schedule_slots(docs, shares, -(-total_rows // block_rows)))
    rows_in_slot = F.least(F.lit(block_rows), total_rows - F.col("slot") * block_rows)
    target_counts = dict(slots.groupBy("number").agg(F.sum(rows_in_slot)).collect())
    sources = [
        (
            name,
            index,
            share / period,
            count,
            target_counts.get(index, 0),
            min(count // _RANGE_ROWS + 1, _MAX_RANGES),
        )
        for index, ((name, count), share) in enumerate(zip(row_counts.items(), shares))
    ]
    ranked = _with_source_rank(
        packed.join(
            _broadcast_rows(docs, sources, _SOURCE_SCHEMA),
            F.col("source").eqNullSafe(F.col("name")),
        )
    )

    epochs = F.expr(
        "CASE WHEN rank < demand THEN sequence(0L, (demand - 1 - rank) DIV supply) END"
    )
    sampled = ranked.withColumn("epoch", F.explode_outer(epochs)).withColumn(
        "draw", F.expr("epoch * supply + rank")
    )
    with_blocks = sampled.withColumn("block", F.expr(f"draw DIV {block_rows}"))
    # Give unselected rows negative block indices, which match no slot, to avoid skew on a null join key.
    keyed = with_blocks.withColumn("block", F.coalesce("block", -1 - F.col("rank")))
    is_selected = F.col("epoch").isNotNull()
    return unpack_docs(
        keyed.join(materialize_join_side(slots), ["number", "block"], "left"),
        selected=is_selected,
        target_weight=F.col("weight"),
        epoch=F.col("epoch"),
        block=F.when(is_selected, F.col("block")),
        release=F.col("release"),
        deadline=F.col("deadline"),
        slot=F.col("slot"),
        position=F.col("slot") * block_rows + F.col("draw") % block_rows,
    )


def interleave(schedule: DataFrame) -> DataFrame:
    """Return the final mixture: the selected rows of a schedule, sorted by position."""
    return schedule.filter("selected").orderBy("position")


def _count_rows_by_source(df: DataFrame) -> dict[str | None, int]:
    counts = df.groupBy("source").count().orderBy("source").take(MAX_SOURCES + 1)
    if len(counts) > MAX_SOURCES:
        raise InputError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return dict(counts)


def _schedule_slots(
    docs: DataFrame, shares: Sequence[int], num_slots: int
) -> DataFrame:
    """Run `pfair_schedule` in chunks. Each spans the longest release interval, so replay at most doubles the work."""
    arrow_schema = ddl_to_arrow_schema(_SLOT_SCHEMA)
    period = sum(shares)
    chunk_size = max(
        [_SLOTS_PER_CHUNK, *(period // share for share in shares if share)]
    )

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (
            chunk_id * chunk_size
            for batch in batches
            for chunk_id in batch["id"].to_pylist()
        ):
            for slots in batched(
                pfair_schedule(shares, start, min(start + chunk_size, num_slots)),
                _SLOTS_PER_CHUNK,
            ):
                yield pa.record_batch(list(zip(*slots)), schema=arrow_schema)

    return docs.sparkSession.range(
        -(-num_slots // chunk_size) if shares else 0
    ).mapInArrow(schedule_chunks, _SLOT_SCHEMA)


def _broadcast_rows(docs: DataFrame, rows: Sequence[tuple], schema: str) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(schema)
    table = pa.table(
        [[row[i] for row in rows] for i in range(len(arrow_schema))],
        schema=arrow_schema,
    )
    return F.broadcast(docs.sparkSession.createDataFrame(table))


def _with_source_rank(df: DataFrame) -> DataFrame:
    """Add each row's `rank` within its source: its index in its hash bucket plus the sizes of preceding buckets."""
    df = df.withColumn("range", F.pmod("shuffled", "ranges"))
    offset = F.sum("count").over(Window.partitionBy("number").orderBy("range")) - F.col(
        "count"
    )
    bucket_offsets = (
        df.groupBy("number", "range")
        .count()
        .select("number", "range", offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("number", "range").orderBy("shuffled")
    )
    return df.join(bucket_offsets.hint("shuffle_hash"), ["number", "range"]).withColumn(
        "rank", F.col("start") + row_number - 1
    )
