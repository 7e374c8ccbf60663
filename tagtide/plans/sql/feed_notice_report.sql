SELECT date_trunc('hour', received_at) AS hour_start,
    count(doc ->> '$.limit') AS n_limits,
    coalesce(sum(try_cast(regexp_extract(doc -> '$.limit.track', '^-?\d+$') AS BIGINT)), 0)::BIGINT
        AS n_withheld,
    count(doc ->> '$.warning') AS n_warnings,
    max(try_cast(regexp_extract(doc -> '$.warning.percent_full', '^-?\d+$') AS BIGINT))
        AS max_percent_full,
    count(doc ->> '$.disconnect') AS n_disconnects
FROM json_lines
WHERE coalesce(doc ->> '$.limit', doc ->> '$.warning', doc ->> '$.disconnect') IS NOT NULL
GROUP BY hour_start
