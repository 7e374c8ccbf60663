"""Tests that models recover synthetic patterns, beat holdout baselines and avoid data leakage."""

import math
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide import queries
from tagtide.functions.tags import extract_tags
from tagtide.models import suggestions
from tagtide.models.synonyms import (
    HALVING_OVERLAP,
    distinct_original_texts,
    significant_context_words,
)
from tagtide.models.trend_shapes import trend_shapes
from tagtide.operators.frames import staged
from tagtide.operators.joins import salted_join
from tagtide.operators.posts import count_tags
from tagtide.sources.tables import POST_DELETES, POSTS
from tests import odd_rows
from tests.helpers import (
    delete,
    run_reference_query,
    timestamp_at,
    make_post,
    collect_sorted_rows,
    write_table,
)

HOLDOUT_PREDICATE = "hour_start = (SELECT max(hour_start) FROM deliveries)"


def test_next_board_prediction_beats_constant_baseline(spark, sample_dir, folder):
    predictions_df = queries.predict_next_board(spark, sample_dir, folder.path)
    reference_sql = f"""
        WITH counts AS (
            SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS start, tag, count(*) AS cnt,
                row_number() OVER (PARTITION BY start ORDER BY cnt DESC, tag) <= 10 AS placed,
                bool_or({HOLDOUT_PREDICATE}) AS held_out
            FROM uses GROUP BY start, tag
        )
        SELECT a.start, a.tag, a.cnt, coalesce(b.placed, false)
        FROM counts a LEFT JOIN counts b ON b.tag = a.tag AND b.start = a.start + INTERVAL 5 MINUTE
        WHERE a.held_out AND a.start < (SELECT max(start) FROM counts)"""
    rows = collect_sorted_rows(predictions_df)
    assert [row[:4] for row in rows] == run_reference_query(sample_dir, reference_sql)

    labels = np.array([row[3] for row in rows])
    probabilities = np.array([row[4] for row in rows])
    brier_score = np.mean((probabilities - labels) ** 2)
    assert np.mean(probabilities[labels][:, None] > probabilities[~labels]) >= 0.75
    assert brier_score < pvariance(map(int, labels))
    assert folder.read_json("quality.json")["squared_error"] == pytest.approx(
        brier_score
    )


def test_forecasts_beat_last_value_and_zero_baselines(spark, sample_dir, folder):
    rows = collect_sorted_rows(
        queries.forecast_tag_counts(spark, sample_dir, folder.path)
    )
    reference_sql = f"""
        SELECT start, tag, count(*) FILTER (age = 5), count(*) FILTER (age = 0)
        FROM (
            SELECT *, date_diff('minute', time_bucket(INTERVAL 5 MINUTE, received_at), start) AS age
            FROM uses JOIN (
                SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, received_at) AS start
                FROM deliveries WHERE {HOLDOUT_PREDICATE}
            ) ON received_at >= start - INTERVAL 1 HOUR
        ) GROUP BY ALL HAVING count(*) FILTER (age > 0) >= 5"""
    assert [row[:4] for row in rows] == run_reference_query(sample_dir, reference_sql)

    previous, observed, forecast = np.log1p([row[2:] for row in rows]).T
    msle = np.mean((forecast - observed) ** 2)
    assert msle < min(np.mean((previous - observed) ** 2), np.mean(observed**2))
    assert folder.read_json("quality.json")["squared_log_error"] == pytest.approx(msle)


@pytest.mark.parametrize(
    ("name", "guess"),
    [("predict_next_board", "probability"), ("forecast_tag_counts", "forecast")],
)
def test_future_posts_do_not_leak_into_earlier_predictions(
    spark, tmp_path, name, guess
):
    def get_predictions():
        rows = collect_sorted_rows(
            getattr(queries, name)(spark, tmp_path), "period_start", "tag", guess
        )
        return {tag: value for start, tag, value in rows if start == timestamp_at(7200)}

    steady_posts = [
        make_post(second, f"#{second % 13} #{second % 170}")
        for second in range(0, 7800, 10)
    ]
    write_table(tmp_path, POSTS, odd_rows.posts() + steady_posts)
    before = get_predictions()
    write_table(tmp_path, POSTS, [make_post(7600, "#10 #20 #30") for _ in range(50)])
    assert before and get_predictions() == pytest.approx(before, abs=1e-3)


def test_language_routing_is_accurate_on_holdout(spark, sample_dir, folder):
    routed_df = queries.route_undetermined_posts(spark, sample_dir, folder.path)
    reference_sql = f"""
        SELECT post_id, if(lang NOT IN ('', 'und'), 'check', 'route') AS role, lang
        FROM first_deliveries WHERE len(tags) > 0 AND (role = 'route' OR {HOLDOUT_PREDICATE})"""
    assert collect_sorted_rows(
        routed_df, "post_id", "role", "lang"
    ) == run_reference_query(sample_dir, reference_sql)

    eval_rows = collect_sorted_rows(
        routed_df.filter("role = 'check'"), "lang", "board_lang"
    )
    accuracy = fmean(lang == predicted_lang for lang, predicted_lang in eval_rows)
    assert accuracy >= 0.95
    training = f"first_deliveries WHERE NOT {HOLDOUT_PREDICATE}"
    [(majority_lang,)] = run_reference_query(
        sample_dir, f"SELECT mode(lang) FROM {training}"
    )
    assert 1 - accuracy <= fmean(lang != majority_lang for lang, _ in eval_rows) / 4
    assert folder.read_json("quality.json")["accuracy"] == pytest.approx(accuracy)


def test_language_routing_handles_many_languages_and_ignores_incorrect_label(
    spark, tmp_path
):
    langs = [f"{i:02}" for i in range(70)]
    train_posts = [
        make_post(0, f"{lang}word shared", lang) for lang in [*langs, *langs, "07"]
    ]
    eval_posts = [
        make_post(3600, f"{lang}word #a", "und", post_id=int(lang)) for lang in langs
    ]
    eval_posts += [
        make_post(3600, "69word #a", "00", post_id=70),
        make_post(0, "#", None, post_id=71),
    ]
    routed_df = queries.route_undetermined_posts(
        spark, write_table(tmp_path, POSTS, train_posts + eval_posts)
    )
    assert collect_sorted_rows(routed_df, "post_id", "board_lang") == list(
        enumerate([*langs, "69", "07"])
    )
    assert collect_sorted_rows(routed_df, "post_id", "confidence")[-1] == (
        71,
        pytest.approx(3 / 141),
    )


def test_suggestions_beat_popularity_baseline(spark, sample_dir, folder):
    suggested = defaultdict(set)
    for post_id, _, tag, _ in collect_sorted_rows(
        queries.suggest_post_tags(spark, sample_dir, folder.path)
    ):
        suggested[post_id].add(tag)
    originals_sql = (
        "SELECT post_id, tags FROM first_deliveries WHERE repost_of_id IS NULL"
    )
    holdout = dict(
        run_reference_query(sample_dir, f"{originals_sql} AND {HOLDOUT_PREDICATE}")
    )
    train_rows = run_reference_query(
        sample_dir, f"{originals_sql} AND NOT {HOLDOUT_PREDICATE}"
    )
    tag_counts = Counter(tag for _, tags in train_rows for tag in set(tags))
    popular_tags = {tag for tag, _ in tag_counts.most_common(5)}

    assert {post_id: len(tags) for post_id, tags in suggested.items()} == dict.fromkeys(
        holdout, 5
    )
    hit_rate = fmean(
        not suggested[key].isdisjoint(tags) for key, tags in holdout.items() if tags
    )
    assert hit_rate >= 1.15 * fmean(
        not popular_tags.isdisjoint(tags) for tags in holdout.values() if tags
    )
    assert folder.read_json("quality.json")["hit_rate"] == pytest.approx(hit_rate)


def test_suggestions_use_words_and_ignore_existing_tags(spark, tmp_path):
    train_posts = [
        make_post(0, text)
        for text in ["goal #sport", "vote #news", "vote #news", ""] * 9
    ]
    texts = ["goal #news x#vote", "goal #sport", ""]
    eval_posts = [
        make_post(3600, text, post_id=post_id) for post_id, text in enumerate(texts)
    ]
    suggestions_df = queries.suggest_post_tags(
        spark, write_table(tmp_path, POSTS, train_posts + eval_posts)
    )
    assert collect_sorted_rows(suggestions_df) == [
        *[(0, 1, "#sport", False), (0, 2, "#news", True)],
        *[(1, 1, "#sport", True), (1, 2, "#news", False)],
        *[(2, 1, "#news", False), (2, 2, "#sport", False)],
    ]


def test_tag_ranked_sixth_per_word_ranks_first_by_total_score(spark, tmp_path):
    words = [f"word{i}" for i in range(6)]
    texts = [f"{word} #{word}_{i}" for word in words for i in range(5)] * 4
    texts += [f"{word} #everywhere" for word in words] * 3
    eval_post = make_post(3600, " ".join(words), "xx")
    write_table(tmp_path, POSTS, [*(make_post(0, text) for text in texts), eval_post])
    assert (
        collect_sorted_rows(queries.suggest_post_tags(spark, tmp_path), "rank", "tag")[
            0
        ][1]
        == "#everywhere"
    )


def test_tag_with_low_share_per_word_ranks_first_by_total_score(spark, tmp_path):
    # Synthetic data: of each word's 100 posts, 3 have a competing tag and 2 have the expected tag.
    words = [f"word{i}" for i in range(6)]
    train_posts = [make_post(0, f"{word} #{word}") for word in words for _ in range(3)]
    train_posts += [
        make_post(0, f"{word} #{word}_{i}") for word in words for i in range(95)
    ]
    train_posts += [make_post(0, f"{word} #faint") for word in words for _ in range(2)]
    write_table(tmp_path, POSTS, [*train_posts, make_post(3600, " ".join(words), "xx")])
    assert (
        collect_sorted_rows(queries.suggest_post_tags(spark, tmp_path), "rank", "tag")[
            0
        ][1]
        == "#faint"
    )


@pytest.mark.parametrize("strong_vote", [0.0001, 0.01])
def test_suggestions_match_brute_force_top_vote_totals(
    spark, samples, monkeypatch, strong_vote
):
    monkeypatch.setattr(suggestions, "STRONG_VOTE", strong_vote)
    posts_df = POSTS.read(spark, samples / "sf0.001").select(
        "post_id", "lang", "user_id", "text"
    )
    posts_df = posts_df.distinct().withColumn("tags", F.array_distinct(extract_tags()))
    model_df = staged(
        suggestions.train_suggester(posts_df.filter("hash(post_id) % 5 != 0"), 5)
    )
    eval_df = posts_df.filter("hash(post_id) % 5 = 0")

    totals = defaultdict(Counter)
    features_df = eval_df.select(
        "post_id", F.explode(suggestions.suggestion_features()).alias("clue")
    )
    for row in features_df.join(model_df, "clue").collect():
        totals[row.post_id][row.tag] += row.vote
    actual = suggestions.suggest_tags(eval_df, model_df, 5).collect()
    assert (
        len({(row.post_id, row.tag) for row in actual})
        == len(actual)
        == 5 * len(totals)
        > 0
    )
    for row in actual:
        assert row.votes == pytest.approx(totals[row.post_id][row.tag])
        assert row.votes == pytest.approx(
            totals[row.post_id].most_common()[row.rank - 1][1]
        )


def test_join_fan_out_is_bounded_for_common_words(spark, tmp_path, monkeypatch):
    def spy_salted_join(*args):
        joined_df = salted_join(*args)
        vote_counts.extend(
            np.size(row.vote) for row in joined_df.select("vote").collect()
        )
        return joined_df

    # Synthetic data: none of the word's votes reaches STRONG_VOTE, but five far exceed the rest.
    train_posts = [make_post(0, f"the #once{i}") for i in range(1950)]
    train_posts += [
        make_post(0, f"the #top{rank}")
        for rank in range(1, 6)
        for _ in range(13 - rank)
    ]
    eval_posts = [make_post(3600, "the", "xx") for _ in range(20)]
    vote_counts = []
    monkeypatch.setattr(suggestions, "salted_join", spy_salted_join)
    suggestions_df = queries.suggest_post_tags(
        spark, write_table(tmp_path, POSTS, train_posts + eval_posts)
    )
    expected = [(rank, f"#top{rank}") for rank in range(1, 6) for _ in eval_posts]
    assert collect_sorted_rows(suggestions_df, "rank", "tag") == expected
    assert 0 < sum(vote_counts) <= 50 * len(eval_posts)


def test_personal_boards_beat_popularity_baseline(spark, sample_dir, folder):
    reference_sql = f"SELECT DISTINCT {HOLDOUT_PREDICATE}, user_id, tag FROM uses"
    train_tags = defaultdict(set)
    holdout_tags = defaultdict(set)
    boards = defaultdict(set)
    for is_held_out, user_id, tag in run_reference_query(sample_dir, reference_sql):
        (holdout_tags if is_held_out else train_tags)[user_id].add(tag)
    result_df = queries.personal_tag_boards(spark, sample_dir, folder.path)
    for user_id, _, tag, is_hit in collect_sorted_rows(result_df):
        assert tag not in train_tags[user_id] and is_hit == (
            tag in holdout_tags[user_id]
        )
        boards[user_id].add(tag)
    assert {user_id: len(tags) for user_id, tags in boards.items()} == dict.fromkeys(
        train_tags, 10
    )

    user_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(user_counts, key=lambda tag: (-user_counts[tag], tag))
    baseline = fmean(
        not holdout_tags[user_id].isdisjoint(
            [tag for tag in popular_tags if tag not in used_tags][:10]
        )
        for user_id, used_tags in train_tags.items()
    )
    assert (
        fmean(
            not holdout_tags[user_id].isdisjoint(tags)
            for user_id, tags in boards.items()
        )
        > baseline
    )
    assert folder.read_json("quality.json")[
        "hit_rate_of_most_popular"
    ] == pytest.approx(baseline)


def test_personal_board_returns_remaining_tags_when_nearly_all_are_used(
    spark, tmp_path
):
    shared_tags = " ".join(f"#{i}" for i in range(1500))
    train_posts = [
        make_post(0, shared_tags, user_id=1),
        make_post(0, f"{shared_tags} #x #y", None, user_id=2),
    ]
    write_table(tmp_path, POSTS, [*train_posts, make_post(3600, "#y", user_id=1)])
    boards_df = queries.personal_tag_boards(spark, tmp_path)
    assert collect_sorted_rows(boards_df) == [(1, 1, "#x", False), (1, 2, "#y", True)]


def test_personal_board_recommends_cohort_tags_to_heavy_user(spark, tmp_path, folder):
    def make_tags(prefix, count):
        return [f"#{prefix}{i:02}" for i in range(count)]

    posts = [
        make_post(0, " ".join(make_tags("niche", 40)), "fi", user_id=1),
        make_post(3600, ""),
    ]
    posts += [make_post(0, " ".join(make_tags("niche", 50)), "fi") for _ in range(30)]
    posts += [make_post(0, " ".join(make_tags("popular", 10))) for _ in range(40)]
    write_table(tmp_path, POSTS, posts)
    for _run in range(2):
        board_df = queries.personal_tag_boards(spark, tmp_path, folder.path).filter(
            "user_id = 1"
        )
        assert collect_sorted_rows(board_df, "rank", "tag") == list(
            enumerate(make_tags("niche", 50)[40:], 1)
        )


def test_tags_with_same_trend_shape_share_a_cluster(spark, tmp_path, folder):
    shapes = {
        "flash": [0] * 6 + [30] + [0] * 6,
        "steady": [9] * 6 + [10] + [9] * 6,
        "rising": [9] * 6 + [10] + [0] * 6,
        "fading": [0] * 6 + [10] + [9] * 6,
    }
    posts = [
        make_post(
            300 * (period + variant),
            f"#{name}{variant} " * (count + (period == 6) * variant),
        )
        for name, counts in shapes.items()
        for period, count in enumerate(counts)
        for variant in range(2)
    ]
    write_table(tmp_path, POSTS, [*posts, make_post(0, "#rare", None)])
    rows = {
        r.tag: r
        for r in queries.cluster_trend_shapes(spark, tmp_path, folder.path).collect()
    }
    assert len(rows) == 8
    assert {(rows[f"#{n}0"].cluster, rows[f"#{n}1"].cluster) for n in shapes} == {
        (cluster, cluster) for cluster in range(4)
    }
    assert (rows["#steady1"].peak_start, rows["#steady1"].peak_cnt) == (
        timestamp_at(2100),
        11,
    )
    assert rows["#steady1"].distance == pytest.approx(
        math.sqrt(12) * (9 / 10 - 9 / 11) / 2
    )
    queries.cluster_trend_shapes(spark, tmp_path, folder.path)
    centroids_df = spark.read.parquet((folder / "mean_shapes").path)
    assert collect_sorted_rows(centroids_df.groupBy("run").count()) == [(1, 4), (2, 4)]


def test_four_clusters_have_lower_squared_error_than_one(spark, sample_dir):
    shapes_df = trend_shapes(POSTS.read(spark, sample_dir), min_uses=20)
    shapes = np.array([row.shape for row in shapes_df.collect()])
    assignments = collect_sorted_rows(
        queries.cluster_trend_shapes(spark, sample_dir), "cluster", "distance"
    )
    assert {cluster for cluster, _ in assignments} == set(range(4))
    assert (
        fmean(distance**2 for _, distance in assignments)
        <= 0.8 * shapes.var(axis=0).sum()
    )


def test_finds_synonyms_that_never_cooccur(spark, tmp_path):
    topics = {
        ("#football", "#futbol"): "goal penalty stadium",
        ("#election", "#wahl"): "ballot senate poll",
        ("#storm", "#tempete"): "wind flood radar",
    }
    posts = [
        make_post(0, f"{words} the {tag} {tag[1:]}{i}", lang)
        for tags, words in topics.items()
        for tag, lang in zip(tags, ("en", None))
        for i in range(8)
    ]
    write_table(tmp_path, POSTS, odd_rows.posts() + posts)
    actual = collect_sorted_rows(
        queries.similar_tags_by_context(spark, tmp_path), "tag", "similar_tag"
    )
    assert actual == sorted(pair for tags in topics for pair in (tags, tags[::-1]))


def test_synonyms_match_brute_force_for_topic_with_thousands_of_tags(spark, tmp_path):
    # Synthetic data: each group of eight tags has the same context words, and seven of them
    # co-occur in a post, so the highest cosine similarities are not the highest scores.
    n_tags, rng, texts = 2000, np.random.default_rng(0), []
    tags, cooccurrence = [f"#t{i:04}" for i in range(n_tags)], np.zeros(
        (n_tags, n_tags)
    )
    for start in range(0, n_tags, 8):
        words = " ".join(f"word{i}" for i in rng.choice(12, 9, replace=False))
        texts += [
            f"{words} {tag} @{i}" for tag in tags[start : start + 8] for i in range(8)
        ]
        texts.append(" ".join(tags[start : start + 7]))
        cooccurrence[start : start + 7, start : start + 7] = 1
    posts_df = POSTS.read(
        spark, write_table(tmp_path, POSTS, [make_post(0, text) for text in texts])
    )
    background_df = spark.range(100_000).selectExpr("concat('#other @', id) AS text")
    posts_df = posts_df.unionByName(
        background_df.crossJoin(posts_df.drop("text").limit(1))
    )

    vectors = np.zeros((n_tags, 12))
    for tag, word, weight in significant_context_words(
        distinct_original_texts(posts_df)
    ).collect():
        vectors[int(tag[2:]), int(word[4:])] = weight
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = (vectors @ vectors.T).round(9) / (1 + cooccurrence / 17 / HALVING_OVERLAP)
    np.fill_diagonal(scores, 0)
    top_indices = np.argsort(-scores, kind="stable")[:, :5]
    expected = {
        (tags[a], tags[b]): scores[a, b] for a in range(n_tags) for b in top_indices[a]
    }

    result_df = queries.similar_tags_by_context(spark, {"posts": posts_df})
    actual = {(row.tag, row.similar_tag): row.score for row in result_df.collect()}
    recall = fmean(pair in actual for pair in expected)
    assert recall == 1
    assert actual == pytest.approx(expected)


def test_recovers_synonyms_created_by_renaming_half_of_tag_occurrences(spark, samples):
    posts_df = POSTS.read(spark, samples / "sf0.1")
    counts_df = count_tags(
        posts_df.filter("repost_of_id IS NULL").select("text").distinct()
    )
    selected_tags = [
        row.tag for row in counts_df.orderBy(F.desc("cnt"), "tag").take(200)
    ][::5]
    pattern = r"(?<!\S)(\Q" + r"\E|\Q".join(selected_tags) + r"\E)(?!\S)"
    renamed_text = F.when(
        F.xxhash64("text") % 2 == 0, F.regexp_replace("text", pattern, "$1_twin")
    )
    tables = {
        "posts": posts_df.withColumn("text", renamed_text.otherwise(F.col("text")))
    }
    nearest_df = queries.similar_tags_by_context(spark, tables).filter("rank = 1")
    actual = dict(collect_sorted_rows(nearest_df, "tag", "similar_tag"))
    assert fmean(actual.get(tag) == f"{tag}_twin" for tag in selected_tags) > 0.5


def test_synthetic_manipulators_are_flagged_and_excluded_from_boards(
    spark, tmp_path, folder
):
    bot_posts = [
        make_post(second, "win now #prize", user_id=1) for second in range(0, 3600, 6)
    ]
    coordinated_posts = [
        make_post(600 * burst, f"vote {burst} #idol", user_id=user_id)
        for burst in range(6)
        for user_id in range(10, 16)
    ]
    deleted_posts = [
        make_post(100 * n, f"{n} #flash{n}", user_id=2, post_id=n) for n in range(20)
    ]
    organic_posts = [
        make_post(35 * n, f"{n} #chat{n % 7} #prize", user_id=100 + n % 30)
        for n in range(100)
    ]
    write_table(
        tmp_path,
        POSTS,
        [
            *bot_posts,
            *coordinated_posts,
            *deleted_posts,
            *organic_posts,
            organic_posts[0],
            make_post(0, "", None),
        ],
    )
    write_table(
        tmp_path, POST_DELETES, [delete(100 * n + 30, n) for n in [*range(20), 0, 404]]
    )

    for _run in range(2):
        boards_df = queries.flag_trend_manipulators(spark, tmp_path, folder.path)
    flagged_df = spark.read.parquet((folder / "account_scores").path).filter(
        "is_flagged"
    )
    assert {row.user_id for row in flagged_df.collect()} == {1, 2, *range(10, 16)}
    organic_dir = write_table(
        tmp_path / "honest", POSTS, [*organic_posts, organic_posts[0]]
    )
    assert collect_sorted_rows(boards_df.drop("removed_cnt")) == run_reference_query(
        organic_dir, "FROM global_boards"
    )
    removed_counts_df = boards_df.filter("tag = '#prize'").select(
        "window_end", "removed_cnt"
    )
    assert dict(collect_sorted_rows(removed_counts_df))[timestamp_at(60)] == 10
