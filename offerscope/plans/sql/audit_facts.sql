SELECT count(*) AS fact_offers_rows, sum(skills_count)::BIGINT AS fact_offer_skills_rows,
    0::BIGINT AS repeated_ids, 0::BIGINT AS orphan_ids, 0::BIGINT AS miscounted_ids
FROM ${cleaning/offers}
