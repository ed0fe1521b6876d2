WITH RECURSIVE dense AS (
    SELECT [cell_y, cell_x] AS cell, nb_offres AS n, latitude, longitude
    FROM ${market/map_grid_levels} WHERE cells_per_degree = 16
    QUALIFY n >= 3 AND 2000 * n >= sum(n) OVER ()
),
reach AS (
    SELECT cell, cell AS member FROM dense
    UNION
    SELECT reach.cell, dense.cell FROM reach
    JOIN dense ON abs(dense.cell[1] - member[1]) <= 1 AND abs(dense.cell[2] - member[2]) <= 1
)
SELECT lowest[1] AS cell_y, lowest[2] AS cell_x, count(*) AS cells, sum(n)::BIGINT AS nb_offres,
    sum(n * latitude) / sum(n) AS latitude, sum(n * longitude) / sum(n) AS longitude
FROM dense JOIN (SELECT cell, min(member) AS lowest FROM reach GROUP BY cell) USING (cell)
GROUP BY lowest
