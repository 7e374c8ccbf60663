"""Running aggregates and state machines over ordered groups of any size.

A window function over a whole group would run in a single task. Instead, each group is split into
consecutive *chunks* that are processed in parallel, and only one summary row per chunk is
propagated across the group.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagtide.operators.frames import checkpointed

# A row's position stores its chunk ID above the lowest 33 bits. Right-shifting by each of these
# amounts in turn identifies its 1,024-row block, its chunk, and its whole group.
_LEVEL_BITS = (10, 23, 31)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    `rows` must have a `chunk` column that is non-decreasing in `order`, such as a timestamp
    truncated to the hour. With no preceding rows, sums are 0 and maxima are null.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}

    preceding_chunks = _preceding_rows_window(
        Window.partitionBy(*keys).orderBy("chunk")
    )
    prefix_aggregates = (
        rows.groupBy(*keys, "chunk")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(preceding_chunks)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    preceding_rows = _preceding_rows_window(
        Window.partitionBy(*keys, "chunk").orderBy(*order)
    )
    running_sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    }
    running_maxima = {
        name: F.greatest(name, F.max(value).over(preceding_rows))
        for name, value in maxima.items()
    }
    return rows.join(prefix_aggregates, [*keys, "chunk"]).withColumns(
        running_sums | running_maxima
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number in the column `name`. `order` must be a unique sort key."""
    chunked = checkpointed(_range_partition(rows, order))
    numbered = with_preceding_aggregates(chunked, (), order, sums={name: F.lit(1)})
    return numbered.withColumn(name, F.col(name) + 1).drop("chunk")


@dataclass(frozen=True)
class StateMachine:
    """A finite-state machine with up to 128 states that consumes one input per row.

    `states` are named tuples, and the first is the initial state. `step(state, input)` is the
    transition function, which returns an output string and the next state.
    """

    states: Sequence[NamedTuple]
    inputs: Sequence[str]
    step: Callable[[NamedTuple, str], tuple[str, NamedTuple]]

    def run(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Run the machine independently on each group's `input` column, sorted by a unique `order`.

        An optional `state` column gives the index of the state to resume the group from. The
        result has `output`, the index (`state`) and fields of the state after each row, and a
        `chunk` column for `with_preceding_aggregates`.

        Rows are grouped into small blocks. A block's start state is not known in advance, so it is
        evaluated from every state. Composing the blocks' transitions resolves the actual ones.
        """
        walks = {
            name: "".join(
                chr(self.states.index(self.step(state, name)[1]))
                for state in self.states
            )
            for name in self.inputs
        }
        chunked = _range_partition(rows, [*keys, *order])
        steps = chunked.select(
            *keys,
            (F.zeroifnull("state") if "state" in rows.columns else F.lit(0)).alias(
                "start"
            ),
            F.monotonically_increasing_id().alias("position"),
            _typed_literal(walks, "map<string, string>")[F.col("input")].alias("walks"),
            F.struct(*(name for name in chunked.columns if name != "state")).alias(
                "row"
            ),
        )
        transition = self._moves()[F.col("row.input")][F.col("start")]
        resolved_steps = self._chain(steps, keys, _LEVEL_BITS)
        return resolved_steps.withColumn("move", transition).select("row.*", "move.*")

    def _chain(
        self, steps: DataFrame, keys: Sequence[str], level_bits: Sequence[int]
    ) -> DataFrame:
        """Replace the group's initial state in `start` with each step's start state via a prefix scan.

        `walks` encodes a step's transitions: character i is the state reached from state i.
        """
        shift_bits, *remaining_levels = level_bits
        step = F.struct(
            *(name for name in steps.columns if name not in (*keys, "start"))
        )
        blocks = steps.groupBy(
            *keys, F.shiftright("position", shift_bits).alias("position")
        ).agg(
            F.sort_array(F.collect_list(step)).alias("steps"),
            F.max("start").alias("start"),
        )
        if remaining_levels:
            blocks = checkpointed(blocks)
            end_states = F.transform(
                F.lit(list(range(len(self.states)))),
                lambda state: F.char(
                    F.aggregate("steps.walks", state, _lookup_end_state)
                ),
            )
            summaries = blocks.withColumn("walks", F.array_join(end_states, "")).drop(
                "steps"
            )
            start_states = self._chain(summaries, keys, remaining_levels)
            blocks = blocks.drop("start").join(start_states, [*keys, "position"])

        def prepend_next_state(acc: Column, walks: Column) -> Column:
            return F.concat(F.char(_lookup_end_state(F.ascii(acc), walks)), acc)

        state_history = F.reverse(
            F.aggregate("steps.walks", F.char("start"), prepend_next_state)
        )
        return (
            blocks.withColumn("trail", state_history)
            .select(*keys, "trail", F.posexplode("steps").alias("place", "step"))
            .select(
                *keys,
                _lookup_end_state(F.col("place"), F.col("trail")).alias("start"),
                "step.*",
            )
        )

    def _moves(self) -> Column:
        """Return the transition table as a literal column, keyed by input and then state index."""

        def build_transition(state: NamedTuple, name: str) -> dict:
            output, next_state = self.step(state, name)
            return {
                "output": output,
                "state": self.states.index(next_state),
                **next_state._asdict(),
            }

        transitions = {
            name: [build_transition(state, name) for state in self.states]
            for name in self.inputs
        }
        fields = "".join(
            f", {name}: {'boolean' if isinstance(value, bool) else 'int'}"
            for name, value in self.states[0]._asdict().items()
        )
        schema = f"map<string, array<struct<output: string, state: int{fields}>>>"
        return _typed_literal(transitions, schema)


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows into evenly sized chunks.

    Partition boundaries are sampled, so checkpoint the result before reusing it.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.withColumn("chunk", F.spark_partition_id())


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _lookup_end_state(state: Column, walks: Column) -> Column:
    """Look up the state reached from `state` in the encoded transitions `walks`."""
    return F.ascii(F.substring(walks, state + 1, 1))
