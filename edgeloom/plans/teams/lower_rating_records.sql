WITH compared AS (
    SELECT src, dst, s.rating AS src_rating, d.rating AS dst_rating,
        CASE WHEN s.rating IS NOT DISTINCT FROM d.rating THEN src <= dst
            ELSE coalesce(s.rating < d.rating, d.rating IS NULL) END AS src_wins
    FROM teammates JOIN players s ON s.id = src JOIN players d ON d.id = dst
)
SELECT src, dst, if(src_wins, src, dst) AS lower_id, if(src_wins, src_rating, dst_rating) AS lower_rating FROM compared
