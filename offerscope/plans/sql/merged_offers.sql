SELECT * FROM (
    SELECT *, 'archive' AS origin FROM ${cleaning/offers}
    UNION ALL BY NAME
    SELECT *, 'pages' AS origin FROM ${plans/swept_offers}
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY origin) = 1
