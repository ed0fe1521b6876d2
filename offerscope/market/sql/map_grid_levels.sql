SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
    floor(longitude * cells_per_degree)::BIGINT AS cell_x, count(*) AS nb_offres,
    count(*) FILTER (is_remote) AS remote_offers,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM ${market/located_offers}, (VALUES (1), (4), (16), (64)) AS zoom(cells_per_degree)
GROUP BY 1, 2, 3
