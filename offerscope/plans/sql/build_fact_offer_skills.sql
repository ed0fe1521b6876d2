SELECT id, title, company_name, city, city_geocode, department, tag.skill
FROM ${cleaning/offers} AS offer, unnest(offer.skills) AS tag(skill)
