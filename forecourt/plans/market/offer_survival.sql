WITH durations AS (
    SELECT brand, model, days_listed,
           sum(count(*)) OVER (PARTITION BY brand, model ORDER BY days_listed DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS still_listed
    FROM {{listings}}
    WHERE has_known_start
    GROUP BY brand, model, days_listed
)
SELECT *,
       product(1 - ended / at_risk) OVER (PARTITION BY brand, model ORDER BY days_listed)
           AS survival
FROM durations
