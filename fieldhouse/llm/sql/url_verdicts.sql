-- The verdict on each page's URL under the production site rules and globs.
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule,
       coalesce(verdict, IF(
           regexp_matches(parts.host, '(^|[.-])(casinos?|poker|bets|betting|gambling|adult|porno?|xxx'
                                      || '|escorts?|pills|viagra|cialis|spam|ads|adserver)[0-9.-]')
           OR regexp_matches(parts.path, '(?i)^/(wp-login\.php|wp-admin/.*|cart|checkout|.*\.(exe|apk))$'),
           'block', 'allow')) AS verdict
FROM parts
LEFT JOIN rules ON suffix('.' || parts.host, '.' || rules.host) AND prefix(parts.path, rules.path)
QUALIFY rank() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
