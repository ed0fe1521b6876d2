SELECT * FROM (
    SELECT seq, id, unnest([
        if(id IS NULL OR id = '', 'missing_id', NULL),
        if(date_creation IS NULL, 'no_date', NULL),
        if(city IS NULL OR city = '', 'no_city', NULL),
        if(department_code IS NULL, 'unknown_department', NULL),
        if((latitude IS NULL) <> (longitude IS NULL) OR (latitude = 0 AND longitude = 0)
            OR abs(latitude) > 90 OR abs(longitude) > 180, 'bad_coordinates', NULL),
        if(regexp_matches(salary_label, '\d') AND salary_median IS NULL, 'unread_salary', NULL),
        if(salary_min > salary_max, 'reversed_salary', NULL)
    ]) AS fault
    FROM ${cleaning/offers} LEFT JOIN departments ON department = department_code
)
WHERE fault IS NOT NULL
