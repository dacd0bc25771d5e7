SELECT match_id, round, next_match_id, count(slot)::INT AS participant_count,
    string_agg(result_text, ';' ORDER BY result_text) AS result_texts
FROM staged_matches
JOIN (
    SELECT match_id, min(next_match_id) FILTER (is_winner) AS next_match_id
    FROM staged_results GROUP BY match_id
) USING (match_id)
LEFT JOIN slots USING (match_id)
GROUP BY match_id, round, next_match_id
