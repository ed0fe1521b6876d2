SELECT id, department_city, city, city_geocode FROM ${cleaning/offers}
