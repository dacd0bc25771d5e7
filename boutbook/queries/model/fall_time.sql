SELECT match_id,
    if(type = 'fall' AND min IN range(60) AND sec IN range(60), 60 * min + sec, NULL)::INT
        AS fall_seconds,
    format('PT{}M{}S', fall_seconds // 60, mod(fall_seconds, 60)) AS fall_time
FROM sound_matches
