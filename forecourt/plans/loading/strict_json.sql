-- An expression: raw_json as JSON, or null. DuckDB alone would accept trailing commas and NaN.
CASE WHEN json_valid(raw_json) AND NOT regexp_matches(
    regexp_replace(raw_json, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
) THEN TRY_CAST(raw_json AS JSON) END
