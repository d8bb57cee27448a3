SELECT *, query_dttm::DATE AS day,
       TRY_CAST(regexp_extract(offer_count, '^[0-9]{1,18}$') AS BIGINT) AS declared_count,
       TRY_CAST(regexp_extract(min_price, '^[0-9]{1,18}$') AS BIGINT) AS declared_low,
       TRY_CAST(regexp_extract(max_price, '^[0-9]{1,18}$') AS BIGINT) AS declared_high
FROM header_history
