SELECT id, skill_text AS skills, skills_count FROM ${cleaning/offers}
