WITH offers AS ${cleaning/corrected_offers},
towns AS ${market/located_communes},
options AS (
    SELECT id, 'given' AS method, NULL::VARCHAR AS commune_code, latitude, longitude,
        1 AS rule, NULL::BIGINT AS population
    FROM ${market/located_offers}
    UNION ALL
    SELECT id, 'commune', commune_code, towns.latitude, towns.longitude, 2, population
    FROM offers JOIN towns ON lieutravail.commune = commune_code
    UNION ALL
    SELECT id, 'city', commune_code, towns.latitude, towns.longitude, 3, population
    FROM offers JOIN towns ON department = department_code AND lower(city) = lower(commune_name)
    UNION ALL
    SELECT id, 'none', NULL, NULL, NULL, 4, NULL FROM offers
)
SELECT * EXCLUDE (rule, population) FROM options
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY rule, population DESC NULLS LAST, commune_code
)
