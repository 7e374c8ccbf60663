SELECT tag,
    row_number() OVER (
        PARTITION BY tag ORDER BY n_together / n_either DESC, n_together DESC, other
    )::INT AS rank,
    other AS related_tag, n_together, n_together / n_either AS jaccard
FROM tag_pairs WHERE n_together >= 2 QUALIFY rank <= 10
