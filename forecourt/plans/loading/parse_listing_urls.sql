WITH split AS (
    SELECT url_index, url,
           string_split(trim(regexp_replace(regexp_replace(url, '(?s)[?#].*', ''),
                                            '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '/'), '/') AS p
    FROM listing_urls
), targets AS (
    SELECT url_index, url AS full_url,
           if(len(p) >= 5, p[2], 'unknown') AS brand,
           if(len(p) >= 5, p[3], 'unknown') AS model,
           if(len(p) >= 5, p[4], url_index::VARCHAR) AS body_id,
           if(len(p) >= 5, p[5], 'used') AS condition,
           concat_ws('_', 'parse', brand, model, body_id) AS task_id
    FROM split
)
SELECT *, count(*) OVER (PARTITION BY task_id) > 1 AS task_id_clash
FROM targets
