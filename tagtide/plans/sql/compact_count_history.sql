WITH aged AS (
    SELECT *, date_diff('hour', hour_start, current_hour) AS age,
        CASE WHEN age = 0 THEN 5 WHEN age <= 2 THEN 60 ELSE 3600 END AS bucket_seconds
    FROM (SELECT *, (SELECT max(hour_start) FROM deliveries) AS current_hour FROM uses)
)
SELECT time_bucket(to_seconds(bucket_seconds), received_at) AS bucket_start, bucket_seconds,
    lang, tag, count(*) AS cnt
FROM aged GROUP BY ALL
