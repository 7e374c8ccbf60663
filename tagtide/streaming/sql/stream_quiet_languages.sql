WITH tagged AS (SELECT DISTINCT lang, window_end FROM lang_boards JOIN displayed USING (lang)),
watched AS (
    SELECT lang, unnest(generate_series(
        min(window_end), (SELECT last_pane FROM feed), INTERVAL 5 SECOND
    )) AS window_end
    FROM tagged GROUP BY lang
),
quiet AS (
    SELECT *, window_end
        - to_seconds(5 * row_number() OVER (PARTITION BY lang ORDER BY window_end)) AS spell
    FROM watched ANTI JOIN tagged USING (lang, window_end)
)
SELECT lang, min(window_end) AS quiet_from, min(window_end) + INTERVAL 15 SECOND AS alert_at,
    count(*) AS n_windows,
    nullif(max(window_end), (SELECT last_pane FROM feed)) + INTERVAL 5 SECOND AS resumed_at
FROM quiet GROUP BY lang, spell HAVING count(*) >= 4
