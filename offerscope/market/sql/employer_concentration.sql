WITH sizes AS (
    SELECT department, company_name, count(*) AS n FROM ${cleaning/corrected_offers}
    WHERE department <> '' AND company_name <> '' GROUP BY ALL
),
ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY department) AS total, sum(n) OVER ranking AS held,
        row_number() OVER ranking AS place
    FROM sizes WINDOW ranking AS (PARTITION BY department ORDER BY n DESC, company_name)
)
SELECT department, sum(n)::BIGINT AS nb_offres, count(*) AS employers,
    sum((n / total) ** 2) AS hhi, arg_min(company_name, place) AS top_employer,
    min(place) FILTER (2 * held >= total) AS employers_for_half
FROM ranked GROUP BY department
