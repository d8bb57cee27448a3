-- An expression: the region of the row's creator_name.
SELECT coalesce(min(iso_code), '') FROM dealers WHERE dealer_name = creator_name
