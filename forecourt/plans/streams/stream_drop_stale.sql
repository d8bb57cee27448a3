SELECT snapshot_id, query_dttm,
       max(query_dttm) OVER (
           ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before,
       coalesce(query_dttm < newest_before, false) AS is_stale,
       if(is_stale, 0, coalesce(positions, 0)) AS offer_rows,
       if(is_stale, 0, 1)::BIGINT AS header_rows
FROM raw_snapshots
LEFT JOIN (SELECT snapshot_id, count(*) AS positions FROM {{explode_offers}} GROUP BY snapshot_id)
    USING (snapshot_id)
