SELECT line_id, received_at, post_id,
    make_timestamp(epoch_us(try_strptime(doc ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y')))
        AS created_at,
    try_cast(regexp_extract(doc -> '$.user.id', '^-?\d+$') AS BIGINT) AS user_id,
    lang, text,
    try_cast(regexp_extract(doc -> '$.retweeted_status.id', '^-?\d+$') AS BIGINT) AS repost_of_id,
    try_cast(regexp_extract(doc -> '$.in_reply_to_status_id', '^-?\d+$') AS BIGINT) AS reply_to_id,
    try_cast(regexp_extract(doc -> '$.user.followers_count', '^-?\d+$') AS BIGINT) AS followers,
    CASE WHEN json_type(doc, '$.place.country_code') = 'VARCHAR'
        THEN doc ->> '$.place.country_code' END AS country_code
FROM line_posts
