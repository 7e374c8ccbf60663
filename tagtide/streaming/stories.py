"""Track stories in a stream as they appear, grow, merge, split and fade."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import MINUTE, timestamp_ntz_lit
from tagtide.functions.tags import extract_tags
from tagtide.operators.frames import staged, union_all
from tagtide.operators.joins import lookup_join
from tagtide.operators.stories import (
    CHAPTER_TAGS_SCHEMA,
    assign_posts,
    find_chapters,
    track_stories,
)
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.spec import EPOCH, BoardSpec
from tagtide.storage.batches import BatchTable, BatchStateStore
from tagtide.storage.folders import Folder, job_folder
from tagtide.streaming.deliveries import SeenPosts
from tagtide.streaming.jobs import PaneJob

STORY_EVENTS_SCHEMA = (
    "period_end timestamp_ntz, story string, event string, related_story string, "
    "n_posts bigint, n_tags bigint, top_tags string"
)
STORY_POSTS_SCHEMA = "post_id bigint, period_end timestamp_ntz, story string"


class StoriesJob(PaneJob):
    """Writes `story_events` and post-to-story assignments (`story_posts`) when a period closes.

    Posts are deduplicated and counted in the period of their first delivery. Only the stories of
    the latest closed period are kept in state.
    """

    def __init__(
        self, feed: Feed, folder: Folder, period_seconds: int = 15 * MINUTE
    ) -> None:
        super().__init__(feed, folder, BoardSpec(period_seconds, period_seconds))
        self.events = BatchTable(folder / "story_events", STORY_EVENTS_SCHEMA)
        self.posts = BatchTable(folder / "story_posts", STORY_POSTS_SCHEMA)
        self._seen = SeenPosts(folder)
        self._open = BatchStateStore(
            folder / "open_stories", f"{CHAPTER_TAGS_SCHEMA}, story string"
        )

    def plan(self) -> DataFrame:
        return self._seen.in_closed_panes(
            self, F.sort_array(F.array_distinct(extract_tags()))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = staged(batch_df)
        latest_period_end = deliveries.agg(F.max("closed_at")).first()[0]
        if latest_period_end is None:
            return
        saved_period_end = self._open.note_for(batch_id)
        emitted_through = (
            datetime.fromisoformat(saved_period_end) if saved_period_end else EPOCH
        )
        new_posts = self._seen.admit(deliveries, batch_id)
        posts = new_posts.withColumnsRenamed(
            {"closed_at": "period_end", "content": "tags"}
        )
        tag_set_counts = posts.groupBy("period_end", "tags").agg(
            F.count("*").alias("n_posts")
        )

        chapter_tags = staged(
            union_all([find_chapters(tag_set_counts), self._open.rows_for(batch_id)])
        )
        events = staged(
            track_stories(chapter_tags, self.spec.slide_seconds, latest_period_end)
        )
        self.events.append(
            events.filter(F.col("period_end") > timestamp_ntz_lit(emitted_through)),
            batch_id,
        )
        chapter_stories = events.select("chapter", "story")
        story_tags = staged(
            lookup_join(chapter_tags.drop("story"), chapter_stories, ["chapter"])
        )
        self.posts.append(assign_posts(posts, story_tags), batch_id)
        self._open.save(
            story_tags.filter(
                F.col("period_end") == timestamp_ntz_lit(latest_period_end)
            ),
            batch_id,
        )
        self._open.save_note(latest_period_end, batch_id)


def stream_evolving_stories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster streaming posts into stories by their tags and emit story events every 15 minutes.

    A story is named after the period in which it appeared and its first tag. The `story_posts`
    table in the output folder maps posts to stories.
    """
    job = StoriesJob(stored_feed(spark, data_dir), job_folder(spark, "stories", output))
    job.run()
    return job.events.read()
