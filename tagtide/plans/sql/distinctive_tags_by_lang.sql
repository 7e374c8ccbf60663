WITH shares AS (
    SELECT lang, tag, count(*) AS cnt,
        sum(count(*)) OVER (PARTITION BY tag)::BIGINT AS tag_total,
        count(*) / sum(count(*)) OVER (PARTITION BY lang) AS lang_share
    FROM uses GROUP BY lang, tag
)
SELECT lang,
    row_number() OVER (PARTITION BY lang ORDER BY cnt / tag_total DESC, cnt DESC, tag)::INT AS rank,
    tag, cnt, tag_total, lang_share / (tag_total / (SELECT count(*) FROM uses)) AS lift
FROM shares WHERE cnt >= 5 QUALIFY rank <= 10
