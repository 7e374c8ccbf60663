SELECT post_id, received_at, lang, generate_subscripts(tags, 1)::INT AS tag_no, unnest(tags) AS tag
FROM deliveries
