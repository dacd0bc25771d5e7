SELECT name, school, weight, year,
    if(count(*) = count(received_at), make_timestamp(epoch_us(min(received_at)))::DATE, NULL)
        AS added_on,
    count(*) - count(received_at) AS sheet_appearances, count(received_at) AS update_appearances,
    (['participant', name, school, weight, year::VARCHAR]).as_uuid() AS participant_id
FROM (SELECT * FROM sides UNION ALL BY NAME SELECT * FROM update_sides)
GROUP BY name, school, weight, year
