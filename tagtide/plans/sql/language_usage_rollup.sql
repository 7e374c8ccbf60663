SELECT ['hour_lang', 'hour', 'lang', 'all'][grouping(hour_start, lang) + 1] AS level,
    hour_start, lang, count(*) AS n_posts, count(*) FILTER (len(tags) > 0) AS n_tagged,
    sum(len(tags))::BIGINT AS n_tags, len(list_distinct(flatten(list(tags)))) AS n_distinct_tags
FROM deliveries GROUP BY CUBE (hour_start, lang) HAVING count(*) > 0
