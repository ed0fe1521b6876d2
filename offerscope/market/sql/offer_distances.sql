SELECT o.seq, o.is_remote, o.salary_median, c.commune_code, c.department_code,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(c.latitude - o.latitude) / 2) ** 2
        + cos(radians(o.latitude)) * cos(radians(c.latitude))
            * sin(radians(c.longitude - o.longitude) / 2) ** 2
    ))) AS distance_km
FROM ${market/located_offers} AS o
JOIN ${market/located_communes} AS c ON c.latitude BETWEEN o.latitude - 1 AND o.latitude + 1
