SELECT latitude, longitude, count(*) AS nb_offres
FROM ${cleaning/offers} WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
