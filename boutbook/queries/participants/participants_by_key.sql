SELECT name, school, weight, year, min(seed) AS seed, min(wrestler_id) AS wrestler_id,
    count(*) AS appearances,
    (['participant', name, school, weight, year::VARCHAR]).as_uuid() AS participant_id
FROM sides GROUP BY name, school, weight, year
