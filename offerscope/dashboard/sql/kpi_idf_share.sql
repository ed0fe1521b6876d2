SELECT
    count(*) FILTER (department IN ('75', '77', '78', '91', '92', '93', '94', '95')) AS idf_offers,
    count(*) AS total_offers,
    round(1000 * idf_offers / nullif(total_offers, 0)) / 10 AS pct_idf
FROM ${cleaning/offers}
