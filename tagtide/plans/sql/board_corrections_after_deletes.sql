SELECT window_end, rank, CASE WHEN new_tag IS NULL THEN 'delete' ELSE 'update' END AS change,
    tag AS old_tag, cnt AS old_cnt, new_tag, new_cnt
FROM global_boards LEFT JOIN (
    SELECT window_end, tag AS new_tag, count(*) AS new_cnt,
        row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, tag)::INT AS rank
    FROM window_uses ANTI JOIN post_deletes USING (post_id) GROUP BY window_end, tag
) USING (window_end, rank)
WHERE tag IS DISTINCT FROM new_tag OR cnt IS DISTINCT FROM new_cnt
