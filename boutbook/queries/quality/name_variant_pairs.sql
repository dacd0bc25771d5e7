WITH roster AS (
    SELECT DISTINCT school, weight, year, first, last,
        [last[:i - 1] || last[i + 1:] FOR i IN generate_series(1, length(last))] AS shortened
    FROM sides WHERE year IS NOT NULL AND '' NOT IN (school, weight, first, last)
)
SELECT school, weight, year, a.first AS first_a, a.last AS last_a, b.first AS first_b,
    b.last AS last_b,
    CASE
        WHEN a.first = b.first
            AND translate(a.last, ' .,-''', '') = translate(b.last, ' .,-''', '') THEN 'punctuation'
        WHEN a.last = b.last AND a.first[:3] = b.first[:3] THEN 'short_name'
        WHEN a.first = b.first AND (
            list_contains(a.shortened, b.last) OR list_contains(b.shortened, a.last)
            OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
        ) THEN 'typo'
    END AS reason
FROM roster a JOIN roster b USING (school, weight, year)
WHERE (a.first, a.last) < (b.first, b.last) AND reason IS NOT NULL
