SELECT match_id, year, concat_ws(',',
    if(match_id IS NULL OR year IS NULL OR coalesce('' IN (sex, div, wt), true),
        'missing_key', NULL),
    if(coalesce('' IN (w_first, w_last, l_first, l_last), true), 'missing_name', NULL),
    if(coalesce('' IN (w_school, l_school), true), 'missing_school', NULL),
    if(round_order IS NULL, 'unknown_round', NULL),
    if(w_first = l_first AND w_last = l_last AND w_school = l_school
        AND '' NOT IN (w_first, w_last, w_school), 'self_match', NULL),
    if(list_bool_or([n < 0 OR n <> floor(n) FOR n IN [w_score, l_score, w_seed, l_seed]]),
        'bad_number', NULL),
    if((min IS NULL) <> (sec IS NULL) OR min NOT IN range(60) OR sec NOT IN range(60),
        'bad_clock', NULL),
    if(type IN ('dec', 'maj', 'tech') AND NOT w_score > l_score, 'score_order', NULL)
) AS problems
FROM normalized LEFT JOIN round_orders USING (round)
WHERE problems <> ''
