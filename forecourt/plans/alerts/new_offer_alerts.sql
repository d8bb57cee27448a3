SELECT * EXCLUDE (days_since_first, is_active, updated_at)
FROM {{offer_lifecycle}}
WHERE offer_url <> '' AND first_seen_date::DATE = updated_at::DATE
