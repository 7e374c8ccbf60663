"""Detect stories: clusters of co-occurring tags tracked across consecutive periods.

A *chapter* is a story's tag cluster within one period. It continues the story of a chapter in the
previous period if each is the other's best match by overlap. Otherwise it starts a new story.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit, seconds
from tagtide.operators.cooccurrence import explode_tag_sets, cooccurring_tag_pairs
from tagtide.operators.frames import checkpointed, staged, union_all
from tagtide.operators.graphs import connected_components, find_forest_roots
from tagtide.operators.joins import lookup_join
from tagtide.operators.ranking import top_n_per_group

# Minimum co-occurrence count and Jaccard similarity required to link two tags in a chapter.
MIN_SHARED_POSTS = 2
MIN_JACCARD = 0.1

HEADLINE_TAGS = 5

CHAPTER_TAGS_SCHEMA = "period_end timestamp_ntz, chapter string, n_posts bigint, tag string, tag_posts bigint"


def find_chapters(tag_sets: DataFrame) -> DataFrame:
    """Cluster the tags in rows `(period_end, tags, n_posts)` into chapters.

    Returns one `CHAPTER_TAGS_SCHEMA` row per clustered tag and period. All periods are clustered
    at once, as a single graph whose nodes are (period, tag) pairs.
    """
    period = F.col("period_end").cast("string")
    nodes = F.transform("tags", lambda tag: F.concat_ws(" ", period, tag))
    tag_sets = checkpointed(
        tag_sets.withColumns({"tags": nodes, "set_id": F.monotonically_increasing_id()})
    )
    meets_min_jaccard = F.col("n_together") >= MIN_JACCARD * F.col("n_either")
    labels = connected_components(
        cooccurring_tag_pairs(tag_sets, MIN_SHARED_POSTS).filter(meets_min_jaccard)
    )
    chapters = labels.select("node", "label").toDF("tag", "chapter")
    clustered = checkpointed(
        lookup_join(explode_tag_sets(tag_sets, "period_end"), chapters, ["tag"])
    )
    post_counts = (
        clustered.drop("tag")
        .distinct()
        .groupBy("chapter")
        .agg(F.sum("n_posts").alias("n_posts"))
    )
    return (
        clustered.groupBy(
            "period_end", "chapter", F.substring_index("tag", " ", -1).alias("tag")
        )
        .agg(F.sum("n_posts").alias("tag_posts"))
        .transform(lookup_join, post_counts, ["chapter"])
    )


def track_stories(
    chapter_tags: DataFrame, period_seconds: int, last_period_end: datetime
) -> DataFrame:
    """Return one row per chapter with its `story` and `event`, plus one per story that ends.

    `chapter_tags` may begin with the last period of an earlier call; those rows have a `story`.
    Chapter events are `appears`, `splits` (from `related_story`), `merges` (has multiple sources),
    `grows`, `holds` and `shrinks`. End events are `joins` (into `related_story`) and `fades`.
    """
    period = seconds(period_seconds)
    overlaps = staged(_find_chapter_overlaps(chapter_tags, period_seconds))
    mutual_matches = overlaps.filter(
        F.col("is_main_source") & F.col("is_main_successor")
    )
    roots = find_forest_roots(
        mutual_matches.select("chapter", "source").toDF("node", "parent")
    )
    summaries = staged(_summarize_chapters(chapter_tags))
    chapters = staged(
        summaries.drop("story")
        .join(roots.select("node", "root").toDF("chapter", "origin"), "chapter", "left")
        .withColumn("origin", F.coalesce("origin", "chapter"))
        .join(summaries.select("chapter", "story").toDF("origin", "story"), "origin")
        .withColumn("story", F.coalesce("story", "origin"))
    )

    sources = chapters.select("chapter", "story", "n_posts").toDF(
        "source", "came_from", "before"
    )
    has_split = F.col("came_from") != F.col("story")
    event = (
        F.when(F.col("source").isNull(), "appears")
        .when(has_split, "splits")
        .when(F.col("n_sources") > 1, "merges")
        .when(F.col("n_posts") > F.col("before"), "grows")
        .when(F.col("n_posts") < F.col("before"), "shrinks")
        .otherwise("holds")
    )
    chapter_events = chapters.join(
        overlaps.filter("is_main_source").join(sources, "source"), "chapter", "left"
    )
    chapter_events = chapter_events.select(
        "period_end",
        "story",
        event.alias("event"),
        F.when(has_split, F.col("came_from")).alias("related_story"),
        *("n_posts", "n_tags", "top_tags", "chapter"),
    )

    successors = (
        overlaps.filter("is_main_successor")
        .join(chapters, "chapter")
        .select("source", "story")
        .toDF("chapter", "related_story")
    )
    end_events = (
        chapters.join(successors, "chapter", "left")
        .filter(~F.col("related_story").eqNullSafe(F.col("story")))
        .filter(F.col("period_end") < timestamp_ntz_lit(last_period_end))
        .select(
            (F.col("period_end") + period).alias("period_end"),
            "story",
            F.when(F.col("related_story").isNull(), "fades")
            .otherwise("joins")
            .alias("event"),
            "related_story",
        )
    )
    return union_all([chapter_events, end_events]).fillna(0, ["n_posts", "n_tags"])


def assign_posts(posts: DataFrame, story_tags: DataFrame) -> DataFrame:
    """Assign each post `(post_id, period_end, tags)` to the story with the most matching tags.

    Ties go to the story with the rarest matching tag. Posts that match no story are dropped.
    """
    post_tags = posts.select("post_id", "period_end", F.explode("tags").alias("tag"))
    candidates = (
        lookup_join(post_tags, story_tags, ["period_end", "tag"])
        .groupBy("post_id", "period_end", "story")
        .agg(F.count("*").alias("n_tags"), F.min("tag_posts").alias("rarest"))
    )
    return top_n_per_group(
        candidates, ["post_id"], [F.desc("n_tags"), "rarest", "story"], 1
    )


def _summarize_chapters(chapter_tags: DataFrame) -> DataFrame:
    sorted_tags = F.sort_array(F.collect_list(F.struct("rank", "tag")))
    top_tags = (
        top_n_per_group(
            chapter_tags, ["chapter"], [F.desc("tag_posts"), "tag"], HEADLINE_TAGS
        )
        .groupBy("chapter")
        .agg(F.array_join(sorted_tags.tag, " ").alias("top_tags"))
    )
    return (
        chapter_tags.groupBy("period_end", "chapter", "story", "n_posts")
        .agg(F.count("*").alias("n_tags"))
        .join(top_tags, "chapter")
    )


def _find_chapter_overlaps(chapter_tags: DataFrame, period_seconds: int) -> DataFrame:
    """Pair each `chapter` with every previous-period chapter (`source`) that shares a tag."""
    previous_tags = chapter_tags.select(
        (F.col("period_end") + seconds(period_seconds)).alias("period_end"),
        "tag",
        F.col("chapter").alias("source"),
        F.col("tag_posts").alias("posts_before"),
    )
    overlap_order = [F.desc("shared"), "source", "chapter"]
    by_chapter = Window.partitionBy("chapter")
    by_source = Window.partitionBy("source")
    return (
        chapter_tags.join(previous_tags, ["period_end", "tag"])
        .groupBy("chapter", "source")
        .agg(F.sum(F.least("tag_posts", "posts_before")).alias("shared"))
        .select(
            "chapter",
            "source",
            F.count("*").over(by_chapter).alias("n_sources"),
            (F.row_number().over(by_chapter.orderBy(*overlap_order)) == 1).alias(
                "is_main_source"
            ),
            (F.row_number().over(by_source.orderBy(*overlap_order)) == 1).alias(
                "is_main_successor"
            ),
        )
    )
