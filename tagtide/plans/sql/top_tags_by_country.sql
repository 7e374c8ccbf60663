SELECT window_end, country_code,
    row_number() OVER (PARTITION BY window_end, country_code ORDER BY count(*) DESC, tag)::INT
        AS rank,
    tag, count(*) AS cnt
FROM (SELECT window_end, place.country_code, tag FROM window_uses)
WHERE country_code <> '' GROUP BY window_end, country_code, tag QUALIFY rank <= 10
