"""Control job that makes launch, relay and shutdown decisions for multiple dashboard servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import lookup_join
from tagtide.operators.ranking import top_n_per_group
from tagtide.operators.relay import MESSAGE_ORDER, with_relay_decisions
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.sources.tables import RELAY_MESSAGES
from tagtide.storage.batches import BatchTable, BatchStateStore, KeyedTable
from tagtide.storage.folders import Folder, job_folder
from tagtide.streaming.jobs import PaneJob

DECISIONS_SCHEMA = (
    "message_id bigint, server_id bigint, action string, blanks int, job_on boolean"
)
CONTROL_LOG_SCHEMA = (
    "message_id bigint, server_id bigint, received_at timestamp_ntz, action string"
)


class RelayJob(PaneJob):
    """Writes the `decisions`, `relayed` and `control_log` tables.

    Decisions depend on order, so each message is buffered in the state store until its pane closes.
    """

    def __init__(self, feed: Feed, folder: Folder) -> None:
        super().__init__(feed, folder)
        self.decisions = BatchTable(folder / "decisions", DECISIONS_SCHEMA)
        self.relayed = BatchTable(folder / "relayed", RELAY_MESSAGES.schema)
        self.control_log = BatchTable(folder / "control_log", CONTROL_LOG_SCHEMA)
        self.servers = KeyedTable(
            folder / "servers", "server_id bigint, state int", ["server_id"]
        )
        self._inbox = BatchStateStore(folder / "inbox", RELAY_MESSAGES.schema)

    def plan(self) -> DataFrame:
        message = F.struct("server_id", "received_at", "event_name", "payload")
        buffered = self.per_pane(
            self.arrivals(), ["message_id"], F.first(message).alias("message")
        )
        return buffered.select("message_id", "message.*")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = self._inbox.save(
            batch_df.filter(F.col("message_id").isNotNull()), batch_id
        )
        if messages.isEmpty():
            return
        server_states = self.servers.matching(messages, before=batch_id)
        messages_with_state = lookup_join(
            messages, server_states, ["server_id"], "left"
        )
        decisions = checkpointed(with_relay_decisions(messages_with_state))
        action = F.col("action")
        not_relayed = decisions.filter(action != "relay")
        latest_first = [F.desc(name) for name in MESSAGE_ORDER]

        self.decisions.append(decisions, batch_id)
        self.relayed.append(
            messages.join(not_relayed, "message_id", "left_anti"), batch_id
        )
        self.control_log.append(
            decisions.filter(action.isin("launch", "shutdown")), batch_id
        )
        self.servers.upsert(
            top_n_per_group(decisions, ["server_id"], latest_first, 1), batch_id
        )


def relay_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the relay job and return the action and resulting server state for each message."""
    feed = stored_feed(spark, data_dir, RELAY_MESSAGES)
    job = RelayJob(feed, job_folder(spark, "relay", output))
    job.run()
    return job.decisions.read()
