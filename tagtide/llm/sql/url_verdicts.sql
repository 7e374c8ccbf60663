WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address
    FROM pages
), sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), words(word) AS (
    SELECT unnest(['casino', 'poker', 'bets', 'betting', 'adult', 'porn', 'xxx', 'escort', 'pills',
                   'viagra', 'spam', 'warez', 'ads', 'adserver', 'adult-education'])
), patterns(pattern, expression) AS (
    VALUES ('/wp-admin/', '/wp-admin/'), ('/wp-login.php', '/wp-login\.php'),
           ('^add-to-cart=', '(^|[^a-z0-9])add-to-cart='), ('^phpsessid=', '(^|[^a-z0-9])phpsessid='),
           ('/redirect?*url=', '/redirect\?.*url=')
), fits AS (
    SELECT page_id, s.host || s.path AS rule, NULL AS pattern, verdict
    FROM parts p JOIN sites s ON ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)
    UNION ALL
    SELECT page_id, NULL, '^' || word || '^', if(word = 'adult-education', 'allow', 'block')
    FROM parts JOIN words ON regexp_matches(host, '(^|[^a-z0-9])' || word || '($|[^a-z0-9])')
    UNION ALL
    SELECT page_id, NULL, pattern, 'block'
    FROM parts JOIN patterns ON regexp_matches(address, expression, 'is')
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM parts LEFT JOIN fits USING (page_id)
QUALIFY row_number() OVER (
    PARTITION BY page_id
    ORDER BY rule IS NULL, length(coalesce(rule, pattern)) DESC, fits.verdict, pattern DESC
) = 1
