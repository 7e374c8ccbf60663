"""Determine the action a dashboard server takes for each incoming message."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.ordered import StateMachine
from tagtide.sources.board_messages import (
    GLOBAL_EVENT,
    LANGUAGE_EVENT,
    VIEWER_EVENT,
    is_empty_payload,
)
from tagtide.spec import EMPTY_WINDOWS_UNTIL_IDLE

MESSAGE_ORDER = ("received_at", "message_id")


class _ServerState(NamedTuple):
    blanks: int
    job_on: bool


def _advance_server_state(state: _ServerState, kind: str) -> tuple[str, _ServerState]:
    match kind:
        case "viewer" if not state.job_on:
            return "launch", state._replace(job_on=True)
        case "global" | "blank" if state.blanks == EMPTY_WINDOWS_UNTIL_IDLE:
            return "shutdown", _ServerState(0, False)
        case "blank":
            return "relay", state._replace(blanks=state.blanks + 1)
        case "global" | "languages":
            return "relay", state
        case _:
            return "ignore", state


_SERVER_STATE_MACHINE = StateMachine(
    states=[
        _ServerState(*state)
        for state in product(range(EMPTY_WINDOWS_UNTIL_IDLE + 1), (False, True))
    ],
    inputs=("viewer", "blank", "global", "languages", "other"),
    step=_advance_server_state,
)


def with_relay_decisions(messages: DataFrame) -> DataFrame:
    """Add each message's `kind`, the `action` taken, and the resulting `blanks` and `job_on`.

    A viewer event launches the board job unless it is already running. Boards are relayed, except
    that the global board after the fourth empty one shuts the job down. Other messages are ignored.
    See `StateMachine.run` for the `state` and `chunk` columns.
    """
    event = F.col("event_name")
    kind = (
        F.when(event == VIEWER_EVENT, "viewer")
        .when((event == GLOBAL_EVENT) & is_empty_payload(), "blank")
        .when(event == GLOBAL_EVENT, "global")
        .when(event == LANGUAGE_EVENT, "languages")
        .otherwise("other")
    )
    inputs = messages.withColumn("input", kind).drop("event_name", "payload")
    decisions = _SERVER_STATE_MACHINE.run(inputs, ["server_id"], MESSAGE_ORDER)
    return decisions.withColumnsRenamed({"input": "kind", "output": "action"})
