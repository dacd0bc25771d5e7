WITH ranks AS (
    SELECT if(w_seed >= 1, w_seed, 'inf') AS w, if(l_seed >= 1, l_seed, 'inf') AS l
    FROM (SELECT DISTINCT * FROM normalized)
)
SELECT least(w, l) AS favourite_seed, nullif(greatest(w, l), 'inf') AS underdog_seed,
    count(*) AS match_count, count(*) FILTER (w > l) AS upsets, upsets / match_count AS upset_rate
FROM ranks WHERE w <> l GROUP BY favourite_seed, underdog_seed
