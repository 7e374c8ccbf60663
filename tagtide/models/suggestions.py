"""Suggest tags for a post from its words, its language and its author."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit
from tagtide.functions.tags import extract_tags
from tagtide.functions.words import BIAS_FEATURE, metadata_feature, extract_words
from tagtide.operators.frames import (
    checkpointed,
    explode_for_pairing,
    repartition_fixed,
    repartition_for_rows,
    staged,
    union_all,
)
from tagtide.operators.joins import lookup_join, salted_join
from tagtide.operators.ordered import with_global_row_number
from tagtide.operators.posts import (
    deduplicate_posts,
    get_latest_hour,
    split_unique_and_duplicates,
)
from tagtide.operators.ranking import top_n_per_group
from tagtide.sources.tables import POSTS, Tables
from tagtide.storage.folders import job_folder, write_metrics

# Pseudo-count added to each feature's post count to down-weight rare features.
SMOOTHING_POSTS = 5
# Votes above this threshold are few per feature and are summed first. Doesn't affect the results.
STRONG_VOTE = 0.01**2
# The top N features are aggregated across many tasks, the rest in one each. Doesn't affect votes.
COMMON_FEATURES = 10_000
# Typical number of strong votes per feature, used to choose the partition count.
_VOTES_PER_FEATURE = 16
# Upper bound on the floating-point error from summing the same votes in a different order.
_ROUNDING_TOLERANCE = 1e-9


def suggestion_features() -> Column:
    """Return a post's features, excluding its tags: words, bias term, language and author."""
    return F.concat(
        extract_words(),
        F.array(
            F.lit(BIAS_FEATURE),
            metadata_feature("in", F.col("lang")),
            metadata_feature("by", F.col("user_id")),
        ),
    )


def train_suggester(posts: DataFrame, size: int) -> DataFrame:
    """Train and stage a model of feature-tag votes, as `(clue, tag, vote, popularity, number)`.

    A vote is the squared fraction of posts with the feature (`clue`) that have the tag, so one
    predictive word outweighs many common ones. Every feature votes for every tag it co-occurs with.
    Popularity only breaks ties, so among tags with no votes, only the `size` most popular can be
    suggested. These get a zero vote from `BIAS_FEATURE`.

    Shuffles identify a tag by `number`, its popularity rank. Rows with a null `clue` hold this mapping.
    """
    tagged = staged(
        posts.filter(F.size("tags") > 0).select(
            "tags", suggestion_features().alias("clues")
        )
    )
    tags = staged(
        tagged.select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg((-F.count("*")).alias("negated"))
        .transform(with_global_row_number, ["negated", "tag"], "number")
        .select("number", "tag", (-F.col("negated")).alias("popularity"))
    )
    votes = staged(_compute_votes(tagged, tags)).filter(F.col("clue") != BIAS_FEATURE)
    # Grouping proves the join key unique, so Spark can eliminate the join if its columns are unused.
    tag_lookup = tags.groupBy("number").agg(
        *(F.max(name).alias(name) for name in ("tag", "popularity"))
    )
    named_votes = votes.join(tag_lookup, "number", "left")
    zero_vote = {"clue": F.lit(BIAS_FEATURE), "vote": F.lit(0.0)}
    fallback = tags.filter(F.col("number") <= size).withColumns(zero_vote)
    return union_all([named_votes, fallback, tags]).select(
        "clue", "tag", "vote", "popularity", "number"
    )


def suggest_tags(posts: DataFrame, model: DataFrame, size: int) -> DataFrame:
    """Return the top `size` tags by total vote for each distinct `post_id`, with their `rank`.

    A common word has weak votes for nearly all tags, so weak votes are joined only for candidates
    that can still reach the top `size`. If the strong votes can't determine a post's candidates,
    the vote threshold is lowered iteratively until they are resolved.
    """
    votes = model.filter(F.col("clue").isNotNull()).select("clue", "number", "vote")
    features = staged(
        posts.select("post_id", F.explode(suggestion_features()).alias("clue"))
    )
    resolved = []
    pending = features
    relevant_votes = votes
    threshold = STRONG_VOTE
    while True:
        batch = staged(_candidate_tags(pending, relevant_votes, threshold, size))
        resolved.append(batch.filter("is_settled").drop("is_settled"))
        unresolved = batch.filter("NOT is_settled")
        if unresolved.isEmpty():
            break
        pending = staged(
            pending.join(unresolved.select("post_id").distinct(), "post_id", "semi")
        )
        relevant_votes = lookup_join(
            votes, pending.select("clue").distinct(), ["clue"], "left_semi"
        )
        threshold /= 100

    candidates = union_all(resolved)
    weak_votes = votes.filter(
        (F.col("vote") <= STRONG_VOTE) & (F.col("clue") != BIAS_FEATURE)
    )
    common_features = lookup_join(
        features, weak_votes.select("clue").distinct(), ["clue"], "left_semi"
    )
    candidate_features = candidates.drop("vote").join(
        common_features.hint("merge"), "post_id"
    )
    remaining_votes = salted_join(
        candidate_features, weak_votes, ["clue", "number"], "inner"
    ).drop("clue")
    # Sort before summing so that floating-point totals are deterministic.
    total = F.aggregate(
        F.sort_array(F.collect_list("vote")), F.lit(0.0), lambda acc, x: acc + x
    )
    top_tags = staged(
        repartition_fixed(candidates.unionByName(remaining_votes), "post_id")
        .groupBy("post_id", "number")
        .agg(total.alias("votes"))
        .transform(top_n_per_group, ["post_id"], [F.desc("votes"), "number"], size)
    )
    tag_lookup = model.filter(F.col("clue").isNull()).select(
        "number", "tag", "popularity"
    )
    tag_lookup = tag_lookup.join(top_tags.select("number").distinct(), "number", "semi")
    return lookup_join(top_tags, tag_lookup, ["number"]).select(
        "post_id", "tag", "popularity", "votes", "rank"
    )


def suggest_post_tags(
    spark: SparkSession, tables: Tables, output: str | None = None, size: int = 5
) -> DataFrame:
    """Train on original posts before the latest hour, and suggest tags for those in that hour."""
    raw_posts = POSTS.read(spark, tables)
    is_new = (
        F.col("received_at") >= timestamp_ntz_lit(get_latest_hour(raw_posts))
    ).alias("is_new")
    columns = (is_new, "repost_of_id", "lang", "user_id", "text")
    unique_posts, duplicates = split_unique_and_duplicates(raw_posts)
    posts = (
        unique_posts.select("post_id", *columns)
        .unionByName(deduplicate_posts(duplicates, *columns))
        .filter(F.col("repost_of_id").isNull())
        .withColumn("tags", F.array_distinct(extract_tags()))
    )
    model = train_suggester(posts.filter(~F.col("is_new")), size)
    new_posts = staged(posts.filter("is_new"))
    suggestions = checkpointed(
        suggest_tags(new_posts, model, size)
        .join(new_posts, "post_id")
        .select(
            "post_id",
            "rank",
            "tag",
            F.array_contains("tags", F.col("tag")).alias("is_hit"),
        )
    )

    most_popular = (
        model.filter(F.col("clue") == BIAS_FEATURE).agg(F.collect_list("tag")).scalar()
    )
    n_tagged, baseline_rate = (
        new_posts.filter(F.size("tags") > 0)
        .select(F.arrays_overlap("tags", most_popular).cast("int").alias("is_hit"))
        .agg(F.count("*"), F.avg("is_hit"))
        .first()
    )
    n_hits = suggestions.filter("is_hit").select("post_id").distinct().count()
    write_metrics(
        job_folder(spark, "tag-suggestions", output),
        "quality",
        tagged_posts=n_tagged,
        hit_rate=n_hits / n_tagged if n_tagged else None,
        hit_rate_of_most_popular=baseline_rate,
    )
    return suggestions


def _compute_votes(tagged: DataFrame, tags: DataFrame) -> DataFrame:
    """Return `(clue, number, vote)` for each feature and tag that co-occur in a post."""
    top_features = checkpointed(
        tagged.select(F.explode("clues").alias("clue"))
        .groupBy("clue")
        .agg(F.count("*").alias("n_posts"))
        .orderBy(F.desc("n_posts"), "clue")
        .limit(COMMON_FEATURES)
    ).hint("broadcast")
    pairs = (
        explode_for_pairing(tagged, "tags", "tag", "clues")
        .transform(lookup_join, tags.select("tag", "number"), ["tag"])
        .select(
            "number",
            (F.col("position") == 0).alias("first"),
            F.explode("clues").alias("clue"),
        )
        .filter(F.col("clue") != BIAS_FEATURE)
    )
    common_counts = (
        pairs.join(top_features, "clue", "left_semi")
        .groupBy("clue", "number")
        .agg(F.count("*").alias("cnt"))
        .join(top_features, "clue")
    )
    rare_counts = (
        repartition_fixed(pairs.join(top_features, "clue", "left_anti"), "clue")
        .groupBy("clue", "number")
        .agg(F.count("*").alias("cnt"), F.count_if("first").alias("as_first_tag"))
        .withColumn("n_posts", F.sum("as_first_tag").over(Window.partitionBy("clue")))
    )
    share = F.col("cnt") / (F.col("n_posts") + SMOOTHING_POSTS)
    votes = union_all([common_counts, rare_counts]).select(
        "clue", "number", (share**2).alias("vote")
    )
    # This sort order improves compression, both on disk and in later shuffles.
    return votes.sortWithinPartitions("clue", "vote", "number")


def _candidate_tags(
    features: DataFrame, votes: DataFrame, threshold: float, size: int
) -> DataFrame:
    """Return top-`size` candidates with summed strong votes, as `(post_id, number, vote, is_settled)`.

    Only votes above `threshold` are joined to the posts, as one array per feature. A post's `slack`
    is an upper bound on what the other votes add to any tag. `is_settled` is true if the slack alone
    can't put a tag in the top `size`.
    """
    vote = F.col("vote")
    slack = F.col("slack")
    cutoff_score = F.col("bar")
    is_included = (vote > threshold) | (F.col("clue") == BIAS_FEATURE)
    feature_votes = votes.groupBy("clue").agg(
        F.sort_array(
            F.collect_list(F.when(is_included, F.struct("vote", "number")))
        ).alias("listed"),
        F.max(F.when(~is_included, vote)).alias("slack"),
    )
    feature_votes = feature_votes.select(
        "clue", "slack", "listed.vote", "listed.number"
    )
    post_votes = salted_join(features, feature_votes, ["clue"], "inner").drop("clue")
    post_window = Window.partitionBy("post_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    strong_vote = F.when(vote > STRONG_VOTE, vote).otherwise(0.0)
    nth_score = F.nth_value("known", size).over(post_window.orderBy(F.desc("known")))
    margin = F.zeroifnull(slack) + _ROUNDING_TOLERANCE
    return (
        repartition_for_rows(
            features.count() * _VOTES_PER_FEATURE, post_votes, "post_id"
        )
        .withColumn("slack", F.sum(slack).over(post_window.orderBy("vote", "number")))
        .select("post_id", "slack", F.inline(F.arrays_zip("number", "vote")))
        .groupBy("post_id", "number")
        .agg(
            F.sum(vote).alias("known"),
            F.sum(strong_vote).alias("vote"),
            F.max(slack).alias("slack"),
        )
        .withColumn("bar", F.zeroifnull(nth_score))
        .filter(F.col("known") + margin >= cutoff_score)
        .select(
            "post_id",
            "number",
            "vote",
            (slack.isNull() | (cutoff_score > margin)).alias("is_settled"),
        )
    )
