-- lower() maps letter by letter, so the dotted capital I and the final sigma are handled first.
WITH stems AS (
    SELECT window_end, tag AS spelling, cnt,
        nfc_normalize(regexp_extract(tag, '^#[\p{L}\p{M}\p{N}_]*')) AS stem
    FROM tag_counts
),
folded AS (
    SELECT *, lower(regexp_replace(
        replace(stem, 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}]\p{M}*)Σ(\p{M}*(?:[^\p{Lu}\p{Ll}\p{M}]|$))', '\1ς\2', 'g'
    )) AS tag
    FROM stems WHERE stem <> '#'
)
SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY sum(cnt) DESC, tag)::INT AS rank,
    tag, sum(cnt)::BIGINT AS cnt, count(*) AS n_spellings,
    first(spelling ORDER BY cnt DESC, spelling) AS top_spelling
FROM folded GROUP BY window_end, tag QUALIFY rank <= 10
