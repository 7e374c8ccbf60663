WITH numbered AS (
    SELECT *, count_if(action = 'launch') OVER in_order::INT AS run_no,
        job_on AND event_name = 'topTags' AS is_slide
    FROM decisions WINDOW in_order AS (PARTITION BY server_id ORDER BY position)
    QUALIFY job_on OR lag(job_on) OVER in_order
),
spaced AS (
    SELECT *, received_at > INTERVAL 10 SECOND + lag(received_at)
        OVER (PARTITION BY server_id, run_no, is_slide ORDER BY position) AS is_overdue
    FROM numbered
)
SELECT server_id, run_no, min(received_at) AS started_at,
    max(received_at) FILTER (action = 'shutdown') AS stopped_at,
    count(*) FILTER (is_slide) AS n_slides, count(*) FILTER (is_slide AND is_blank) AS n_blank,
    (epoch_us(min(received_at) FILTER (is_slide)) - epoch_us(min(received_at))) / 1e6
        AS startup_seconds,
    count(*) FILTER (is_slide AND is_overdue) AS n_overdue
FROM spaced GROUP BY server_id, run_no
