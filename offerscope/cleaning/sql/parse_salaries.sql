SELECT id, salary_min, salary_max, salary_median FROM ${cleaning/offers}
