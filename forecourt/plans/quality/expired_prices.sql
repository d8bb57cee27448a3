WITH observations AS (
    SELECT DISTINCT creator_name, offer_url, query_dttm::DATE AS day, price_valid_until AS stated,
           TRY_CAST(regexp_extract(price_valid_until, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
               AS valid_until
    FROM offer_history
    WHERE offer_url <> ''
)
SELECT creator_name, count(*) AS observations,
       count(*) FILTER (valid_until >= day) AS valid_count,
       count(*) FILTER (valid_until < day) AS expired_count,
       count(*) FILTER (valid_until IS NULL AND stated <> '') AS unreadable_count,
       count(*) FILTER (stated = '') AS undated_count,
       max(day - valid_until) FILTER (valid_until < day) AS max_days_overdue
FROM observations
GROUP BY creator_name
