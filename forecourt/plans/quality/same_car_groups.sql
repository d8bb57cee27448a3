WITH RECURSIVE postings AS (
    SELECT offer_url, min(query_dttm) AS first_seen
    FROM offer_history
    WHERE offer_url <> ''
    GROUP BY offer_url
), photos AS (
    SELECT *
    FROM (SELECT DISTINCT offer_url, image_url FROM offer_history)
    WHERE offer_url <> '' AND image_url <> ''
    QUALIFY count(*) OVER (PARTITION BY image_url) <= 20
), links AS (
    SELECT DISTINCT a.offer_url AS here, b.offer_url AS there
    FROM photos AS a JOIN photos AS b USING (image_url)
), reached AS (
    SELECT offer_url, offer_url AS here FROM postings
    UNION
    SELECT offer_url, there FROM reached JOIN links USING (here)
)
SELECT p.offer_url, p.first_seen,
       first(q.offer_url ORDER BY q.first_seen, q.offer_url) AS original_url,
       count(*) AS group_size, p.first_seen > min(q.first_seen) AS is_repost
FROM reached AS r
JOIN postings AS p ON p.offer_url = r.offer_url
JOIN postings AS q ON q.offer_url = r.here
GROUP BY p.offer_url, p.first_seen
