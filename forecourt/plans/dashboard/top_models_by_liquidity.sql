SELECT row_number() OVER (ORDER BY delisted_share DESC, mean_days_listed, brand, model)::INT
           AS place,
       *
FROM (
    SELECT brand, model, count(*) AS offers, count(*) FILTER (has_ended) AS delisted,
           delisted / offers AS delisted_share, avg(days_listed) AS mean_days_listed
    FROM {{listings}}
    GROUP BY brand, model
)
QUALIFY place <= 10
