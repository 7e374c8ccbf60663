SELECT written AS hour_start, lang, tag, count(*) AS cnt,
    count(*) FILTER (loaded > written) AS late_cnt, max(loaded) AS last_load
FROM (SELECT lang, tag, date_trunc('hour', created_at) AS written, hour_start AS loaded FROM uses)
GROUP BY written, lang, tag
