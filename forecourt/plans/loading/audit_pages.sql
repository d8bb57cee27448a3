SELECT fetch_id, url, status,
       length(html) AS text_length,
       coalesce(status = 200, false) AS is_ok,
       contains(lower(body), 'velmora') AND contains(lower(body), 'm3') AS has_model_terms,
       contains(lower(body), 'цена') OR contains(lower(body), 'price') AS has_price_terms,
       left(body, 50000) AS html_sample
FROM (SELECT *, if(status = 200, html, NULL) AS body FROM page_fetches)
