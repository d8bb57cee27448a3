-- An expression over a saved filter and a segment.
(coalesce(len(brands), 0) = 0 OR list_contains(brands, brand))
AND (coalesce(len(models), 0) = 0 OR list_contains(models, model))
AND (coalesce(len(body_ids), 0) = 0 OR list_contains(body_ids, body_id))
