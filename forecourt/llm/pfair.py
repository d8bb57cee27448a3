"""Proportionate-fair (Pfair) scheduling of source blocks, parallelized over frames of slots.

Follows Baruah et al., "Proportionate Progress" (1996): block `j` of a source with weight `w` is
released at slot `floor(j / w)` and due before slot `ceil((j + 1) / w)`. Earliest deadline first
(EDF) meets all of these windows, so every source stays less than one block from its target share.

EDF is sequential, but it can be distributed across tasks without changing the result:

1. For each frame, find the slots left idle by the blocks whose windows are fully contained in it.
   There are at most two per source, since only one window per source can cross each boundary.
2. Assign the idle slots to the boundary-crossing blocks by deadline, which gives each source's
   block count at each boundary. The slots that a set of blocks fills do not depend on their order.
3. Schedule each frame independently from those starting counts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from heapq import heappop, heappush, merge
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.tasks import create_local_dataframe
from forecourt.session import ship_library

# Frames are enlarged if frames * sources would exceed this, which bounds driver memory in step 2.
_PLANNED_COUNTS = 1 << 21

_BATCH_ROWS = 1 << 14
_COLUMNS = ("slot", "deadline", "owner", "nth", "release")


class Block(NamedTuple):
    """The `nth` block of the source with index `owner`. Blocks sort by earliest deadline."""

    deadline: int
    owner: int
    nth: int
    release: int


@dataclass(frozen=True)
class SourceWeights:
    """Source weights, stored in `tickets` as positive integers of arbitrary size."""

    tickets: tuple[int, ...]

    @cached_property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(self.tickets)

    def release(self, source: int, index: int) -> int:
        """Return the earliest slot in which a source's block at `index` can be scheduled."""
        return index * self.period // self.tickets[source]

    def block(self, source: int, index: int) -> Block:
        """Return a source's block at `index`, with its release slot and deadline."""
        deadline = -(-(index + 1) * self.period // self.tickets[source])
        return Block(deadline, source, index, self.release(source, index))

    def inside(self, frame: range) -> list[range]:
        """Return, per source, the block indices whose windows are fully contained in `frame`."""
        return [
            range(
                -(-frame.start * weight // self.period),
                frame.stop * weight // self.period,
            )
            for weight in self.tickets
        ]

    def idle_slots(self, frame: range) -> Iterator[int]:
        """Yield the slots of `frame` left idle if its contained blocks run as early as possible."""
        contained = enumerate(self.inside(frame))
        releases = merge(
            *(
                map(partial(self.release, source), blocks)
                for source, blocks in contained
            )
        )
        next_free = frame.start
        for release in chain(releases, [frame.stop]):
            yield from range(next_free, release)
            next_free = max(next_free, release) + 1

    def earliest_deadline_first(
        self, slots: Iterable[int], served: Sequence[int], skipped: Sequence[range] = ()
    ) -> Iterator[Block]:
        """Yield one block per slot, resuming from the `served` counts and omitting `skipped`."""
        unreleased: list[tuple[int, Block]] = []
        ready: list[Block] = []

        def enqueue(source: int, index: int) -> None:
            is_skipped = skipped and index in skipped[source]
            block = self.block(source, skipped[source].stop if is_skipped else index)
            heappush(unreleased, (block.release, block))

        for source, count in enumerate(served):
            enqueue(source, count)
        for slot in slots:
            while unreleased and unreleased[0][0] <= slot:
                heappush(ready, heappop(unreleased)[1])
            next_block = heappop(ready)
            enqueue(next_block.owner, next_block.nth + 1)
            yield next_block

    def served_after(
        self, frame: range, served: Sequence[int], idle: Iterable[int]
    ) -> list[int]:
        """Return each source's block count at the end of `frame`, given the counts at its start."""
        contained = self.inside(frame)
        end_counts = [count + len(blocks) for count, blocks in zip(served, contained)]
        for block in self.earliest_deadline_first(idle, served, contained):
            end_counts[block.owner] += 1
        return end_counts


def build_pfair_schedule(
    spark: SparkSession,
    weights: SourceWeights,
    num_slots: int,
    min_frame_size: int = 1 << 16,
) -> DataFrame:
    """Build the Pfair schedule for the first `num_slots` slots.

    Returns one row per `slot` with its block's `deadline`, `owner`, `nth` and `release`. The frame
    size is at least `min_frame_size` slots and does not affect the result.
    """
    ship_library(spark)
    frame_size = max(
        min_frame_size, -(-num_slots * len(weights.tickets) // _PLANNED_COUNTS)
    )
    starts = range(0, num_slots, frame_size)

    def get_frame(start: int) -> range:
        return range(start, min(start + frame_size, num_slots))

    def find_idle_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            idle = [
                list(weights.idle_slots(get_frame(start)))
                for start in batch["id"].to_pylist()
            ]
            yield batch.append_column("idle", pa.array(idle, pa.list_(pa.int64())))

    def schedule_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for initial_state in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            frame = get_frame(initial_state["start"])
            blocks = weights.earliest_deadline_first(frame, initial_state["served"])
            rows = ((slot, *block) for slot, block in zip(frame, blocks))
            while chunk := list(islice(rows, _BATCH_ROWS)):
                yield pa.record_batch(list(map(pa.array, zip(*chunk))), _COLUMNS)

    served = [[0] * len(weights.tickets)]
    non_final_frames_df = spark.range(0, max(num_slots - frame_size, 0), frame_size)
    idle_table = (
        non_final_frames_df.mapInArrow(find_idle_slots, "id long, idle array<long>")
        .toArrow()
        .sort_by("id")
    )
    for start, idle_slots in zip(starts, idle_table["idle"]):
        served.append(
            weights.served_after(get_frame(start), served[-1], idle_slots.as_py())
        )

    schema = {"start": pa.int64(), "served": pa.list_(pa.int64())}
    initial_states_df = create_local_dataframe(spark, zip(starts, served), schema)
    return initial_states_df.mapInArrow(
        schedule_frames, ", ".join(f"{name} long" for name in _COLUMNS)
    )
