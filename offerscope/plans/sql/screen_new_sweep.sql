WITH offers AS (
    SELECT *, false AS swept FROM ${cleaning/offers}
    UNION ALL BY NAME
    SELECT *, true AS swept FROM ${plans/swept_offers}
), observed AS (
    SELECT swept, unnest([
        {'feature': 'department', 'value': department},
        {'feature': 'contract_type', 'value': contract_type},
        {'feature': 'experience_required', 'value': experience_required},
        {'feature': 'is_remote', 'value': is_remote::VARCHAR},
        {'feature': 'salary_band', 'value': floor(salary_median / 10000)::VARCHAR},
        {'feature': 'dated', 'value': (date_creation IS NOT NULL)::VARCHAR},
        {'feature': 'gps', 'value': (latitude IS NOT NULL AND longitude IS NOT NULL)::VARCHAR}
    ] || [
        {'feature': 'skill:' || term, 'value': list_contains(skills, term)::VARCHAR}
        FOR term IN vocabulary.terms
    ], recursive := true)
    FROM offers, ${cleaning/vocabulary} AS vocabulary
), shares AS (
    SELECT feature, count(*) FILTER (NOT swept) AS archived, count(*) FILTER (swept) AS arrived,
        abs(archived / nullif(sum(archived) OVER (PARTITION BY feature), 0)
            - arrived / nullif(sum(arrived) OVER (PARTITION BY feature), 0)) AS difference
    FROM observed GROUP BY feature, value
)
SELECT feature, sum(archived)::BIGINT AS archive_offers, sum(arrived)::BIGINT AS sweep_offers,
    count(*) FILTER (archived = 0) AS new_values, count(*) FILTER (arrived = 0) AS lost_values,
    sum(difference) / 2 AS shift, sweep_offers = 0 OR coalesce(shift > 0.2, false) AS alert
FROM shares GROUP BY feature
