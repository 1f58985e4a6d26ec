WITH urls AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), judged AS (
    SELECT *,
        (SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path)) FROM rules r
         WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)) AS fit,
        regexp_matches('.' || host,
            '[.@](ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org)\.?(:[0-9]*)?$') AS listed
    FROM urls u
)
SELECT page_id, host, path, fit.rule AS rule, coalesce(fit.verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM judged
