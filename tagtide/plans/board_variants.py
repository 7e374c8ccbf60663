"""Board variants: with ties, over longer windows, with normalised tags, or by audience or gain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import HOUR, MINUTE
from tagtide.functions.tags import (
    TAG_PREFIX,
    normalise_tag,
    strip_trailing_punctuation,
    extract_tags,
)
from tagtide.operators.boards import boards
from tagtide.operators.frames import checkpointed, union_all
from tagtide.operators.joins import lookup_join
from tagtide.operators.posts import deduplicate_posts
from tagtide.operators.windows import (
    SLIDE_RANGE_COLUMNS,
    sum_overlapping_ranges,
    pane_counts,
    pane_end,
    window_total_ranges,
    rank_tags_per_window,
    explode_windows,
    explode_panes,
    with_slide_range,
)
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec


def top_tags_with_ties(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the global boards including ties, flagging tags that qualify under any tie-break.

    Any number of tags may tie, so the distinct counts in each window are ranked instead of the
    tags themselves. The tags are then joined back to the qualifying counts.
    """
    join_keys = [*SLIDE_RANGE_COLUMNS, "cnt"]
    tag_ranges = checkpointed(
        window_total_ranges(
            pane_counts(POSTS.read(spark, tables), spec=spec), spec=spec
        )
    )
    rank_window = Window.partitionBy("window_end").orderBy(F.desc("cnt"))
    tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    top_counts = (
        explode_windows(
            tag_ranges.groupBy(*join_keys).agg(F.count("*").alias("n_tags")), spec
        )
        .withColumn("n_at_least", F.sum("n_tags").over(rank_window))
        .withColumn("n_tied", F.sum("n_tags").over(tie_window))
        .withColumn("rank", F.col("n_at_least") - F.col("n_tied") + 1)
        .filter(F.col("rank") <= spec.size)
    )
    return lookup_join(tag_ranges, top_counts, join_keys).select(
        "window_end",
        "tag",
        "cnt",
        F.col("rank").cast("int"),
        "n_tied",
        (F.col("n_at_least") <= spec.size).alias("is_certain"),
    )


def multi_span_boards(
    spark: SparkSession,
    tables: Tables,
    spans: Sequence[int] = (5 * MINUTE, 15 * MINUTE, HOUR),
) -> DataFrame:
    """Return per-minute language boards for each span (in seconds), from shared pane counts."""
    minute_spec = BoardSpec(MINUTE, MINUTE)
    panes = checkpointed(pane_counts(POSTS.read(spark, tables), ["lang"], minute_spec))
    return union_all(
        boards(panes, ["lang"], BoardSpec(span, MINUTE)).select(
            F.lit(span).alias("span_seconds"), "*"
        )
        for span in spans
    )


def folded_tag_boards(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the global boards with tags normalised for case, Unicode form and punctuation."""
    counts = pane_counts(POSTS.read(spark, tables), spec=spec)
    spelling_counts = checkpointed(counts.withColumnRenamed("tag", "spelling"))
    # Only distinct non-ASCII spellings need the Python UDF.
    non_ascii = spelling_counts.select("spelling").filter(
        F.length("spelling") < F.octet_length("spelling")
    )
    normalised = non_ascii.distinct().withColumn("tag", normalise_tag("spelling"))
    panes = (
        lookup_join(spelling_counts, normalised, ["spelling"], "left")
        .withColumn(
            "tag", F.coalesce("tag", F.lower(strip_trailing_punctuation("spelling")))
        )
        .filter(F.col("tag") != TAG_PREFIX)
    )
    merged = panes.groupBy("pane_end", "tag").agg(F.sum("cnt").alias("cnt"))
    entry_keys = ["window_end", "rank", "tag", "cnt"]
    return (
        explode_panes(boards(merged, spec=spec), spec)
        .join(panes.withColumnRenamed("cnt", "uses"), ["pane_end", "tag"])
        .groupBy(*entry_keys, "spelling")
        .agg(F.sum("uses").alias("uses"))
        .groupBy(*entry_keys)
        .agg(
            F.count("*").alias("n_spellings"),
            F.min_by("spelling", F.struct(-F.col("uses"), "spelling")).alias(
                "top_spelling"
            ),
        )
    )


def top_tags_by_authors(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the global boards by exact distinct author count, so no single account can dominate.

    In each window, an author is counted only in their latest pane with the tag, so a pane's range
    ends before their next pane starts. This turns the distinct count into a plain sum over ranges.
    """
    author_window = Window.partitionBy("tag", "user_id").orderBy("first_slide")
    newest_until = F.least("last_slide", F.lead("first_slide").over(author_window) - 1)
    range_counts = (
        with_slide_range(
            pane_counts(POSTS.read(spark, tables), ["user_id"], spec), spec
        )
        .withColumn("newest_until", newest_until)
        .groupBy("tag", *SLIDE_RANGE_COLUMNS, "newest_until")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("n_authors"))
    )
    zero = F.lit(0).cast("long")
    usage_range = F.struct("last_slide", "cnt", zero.alias("n_authors"))
    author_range = F.struct(
        F.col("newest_until").alias("last_slide"), zero.alias("cnt"), "n_authors"
    )
    ranges = range_counts.select(
        "tag", "first_slide", F.inline(F.array(usage_range, author_range))
    )
    totals = sum_overlapping_ranges(ranges, ["tag"], spec, ["cnt", "n_authors"])
    ranked = rank_tags_per_window(totals, (), spec, measure="n_authors")
    return ranked.select("window_end", "rank", "tag", "n_authors", "cnt")


def top_tags_by_followers(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the global boards by follower count, summed over each tag's deduplicated posts."""
    tags = F.array_distinct(extract_tags()).alias("tags")
    panes = (
        deduplicate_posts(POSTS.read(spark, tables), pane_end(spec), "followers", tags)
        .filter(F.col("followers") > 0)
        .withColumn("tag", F.explode("tags"))
        .groupBy("pane_end", "tag")
        .agg(F.sum("followers").alias("n_followers"), F.count("*").alias("n_posts"))
    )
    totals = sum_overlapping_ranges(
        with_slide_range(panes, spec), ["tag"], spec, ["n_followers", "n_posts"]
    )
    ranked = rank_tags_per_window(totals, (), spec, measure="n_followers")
    return ranked.select("window_end", "rank", "tag", "n_followers", "n_posts")


def rising_tag_boards(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the global boards by count increase over the preceding non-overlapping window.

    Tags with no increase are excluded. A pane adds to its tag's gain while it is in the window,
    then subtracts from it for one more window length.
    """
    positive_range = F.struct(*SLIDE_RANGE_COLUMNS, F.col("cnt").alias("gain"), "cnt")
    negative_range = F.struct(
        *(
            (F.col(bound) + spec.panes_per_window).alias(bound)
            for bound in SLIDE_RANGE_COLUMNS
        ),
        (-F.col("cnt")).alias("gain"),
        F.lit(0).cast("long").alias("cnt"),
    )
    panes = with_slide_range(pane_counts(POSTS.read(spark, tables), spec=spec), spec)
    ranges = panes.select("tag", F.inline(F.array(positive_range, negative_range)))
    ranked = rank_tags_per_window(
        sum_overlapping_ranges(ranges, ["tag"], spec, ["gain", "cnt"]),
        (),
        spec,
        measure="gain",
    )
    return ranked.select("window_end", "rank", "tag", "cnt", "gain")
