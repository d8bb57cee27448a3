SELECT run_date,
       count(url_index) AS total_urls,
       count(document) AS parsed_urls,
       parsed_urls AS stored_urls,
       round_even(1000 * parsed_urls / nullif(total_urls, 0), 0) / 10 AS parsed_percent,
       parsed_percent AS stored_percent,
       if(parsed_urls = 0, 'none_parsed', NULL) AS warning
FROM (SELECT DISTINCT run_date FROM page_fetches)
LEFT JOIN {{listed_loads}} USING (run_date)
GROUP BY run_date
