SELECT school AS name, count(*) AS appearances, NULL::VARCHAR AS location,
    (['school', school]).as_uuid() AS school_id
FROM sides WHERE school IS NOT NULL GROUP BY school
