WITH nearest AS (
    FROM ${market/offer_distances} WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance_km, commune_code) = 1
)
SELECT id, commune_code, distance_km, department_code = department AS same_department
FROM ${market/located_offers} LEFT JOIN nearest USING (seq)
