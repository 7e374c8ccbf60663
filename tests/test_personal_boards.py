"""Tests that personal boards are exact and their partition count scales with input size."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tagtide.models.personal_boards import top_unused_tags
from tagtide.operators import frames
from tests.helpers import make_df, collect_sorted_rows


def test_top_unused_tags_bounds_partition_size_and_matches_brute_force(
    spark, monkeypatch
):
    # Synthetic cohort scores and users. User 0 has used nearly every tag.
    rng, tags = random.Random(5), [f"#{i:03}" for i in range(200)]
    cohort_scores = {
        cohort: {tag: rng.randrange(50) for tag in tags} for cohort in "abc"
    }
    user_tags = {user: rng.sample(tags, 3 if user else 195) for user in range(200)}
    user_cohorts = {user: rng.sample("abc", 2) for user in user_tags}
    membership_rows = [
        (user, len(user_tags[user]), cohort)
        for user in user_tags
        for cohort in user_cohorts[user]
    ]
    score_rows = [
        (cohort, *entry)
        for cohort, tag_scores in cohort_scores.items()
        for entry in tag_scores.items()
    ]
    user_tag_rows = [(user, tag) for user in user_tags for tag in user_tags[user]]

    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200, raising=False)
    boards_df = top_unused_tags(
        make_df(spark, "user_id bigint, n_used bigint, circle string", membership_rows),
        make_df(spark, "circle string, tag string, score bigint", score_rows),
        make_df(spark, "user_id bigint, tag string", user_tag_rows),
        10,
    )
    actual = collect_sorted_rows(boards_df.withColumn("task", F.spark_partition_id()))

    expected = []
    for user, used_tags in user_tags.items():
        scores = {
            tag: max(cohort_scores[cohort][tag] for cohort in user_cohorts[user])
            for tag in tags
        }
        unused_tags = sorted(
            set(tags) - set(used_tags), key=lambda tag: (-scores[tag], tag)
        )
        expected += [(user, rank, tag) for rank, tag in enumerate(unused_tags[:10], 1)]
    assert [row[:3] for row in actual] == expected
    assert max(Counter(row[3] for row in actual).values()) <= 200
