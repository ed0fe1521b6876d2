SELECT row_number() OVER (ORDER BY fact.skill, fact.id NULLS LAST) AS row_no,
    nullif(COLUMNS('.*'), '') AS '\0'
FROM ${plans/build_fact_offer_skills} AS fact
