WITH sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(pattern) AS (
    VALUES ('adult'), ('porn'), ('xxx'), ('casino'), ('free-bets'), ('cheap-pills'), ('spam'),
           ('ads-track*'), ('/ads/*/banner')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitted AS (
    SELECT p.*,
           (SELECT arg_max({'rule': s.host || s.path, 'verdict': s.verdict}, length(s.host || s.path))
            FROM sites s
            WHERE (p.host = s.host OR ends_with(p.host, '.' || s.host))
              AND starts_with(p.path, s.path)) AS site,
           (SELECT max({'size': length(pattern), 'pattern': pattern}).pattern
            FROM patterns
            WHERE regexp_matches(
                p.host || p.path,
                if(pattern[1] = '/', '', '(^|[^a-z0-9])') || replace(pattern, '*', '.*')
                    || '($|[^a-z0-9])', 'is')) AS pattern
    FROM parts p
)
SELECT page_id, host, path, site.rule AS rule,
       coalesce(site.verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, pattern, NULL) AS pattern
FROM fitted
