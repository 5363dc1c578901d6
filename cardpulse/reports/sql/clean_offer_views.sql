SELECT * REPLACE (
    date_trunc('second', viewed_at) AS viewed_at,
    if(lower(was_clicked) IN ('true', '1', '1.0'), 1, 0) AS was_clicked
)
FROM offer_views_raw
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY seq_no) = 1
