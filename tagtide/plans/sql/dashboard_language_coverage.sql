SELECT lang, lang_name,
    CASE WHEN lang IS NULL THEN 'missing'
        WHEN lang IN (SELECT code FROM lang_blacklist) THEN 'blacklisted'
        WHEN lang_name IS NULL THEN 'unlisted'
        WHEN u.n_posts IS NULL THEN 'unused' ELSE 'displayed' END AS coverage,
    coalesce(u.n_posts, 0) AS n_posts, coalesce(u.n_tags, 0) AS n_tags,
    coalesce(u.n_tags / nullif((SELECT count(*) FROM uses), 0), 0) AS tag_share
FROM (
    SELECT lang, count(*) AS n_posts, sum(len(tags))::BIGINT AS n_tags FROM deliveries GROUP BY lang
) u
FULL JOIN (SELECT code AS lang, name AS lang_name FROM lang_dim) USING (lang)
