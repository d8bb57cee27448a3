SELECT fetch_id, (generate_subscripts(blocks, 1) - 1)::INT AS block_index, unnest(blocks) AS block
FROM (
    SELECT fetch_id, regexp_extract_all(
        html,
        replace('(?s)<script\s+type="application/ld\+json">\s*(\{.*?\})\s*</script>',
                '\s', '[\s\p{Z}\x0b\x85]'),
        1) AS blocks
    FROM page_fetches
    WHERE status = 200
)
