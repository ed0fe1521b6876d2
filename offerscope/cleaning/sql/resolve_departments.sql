SELECT id, department_api, department FROM ${cleaning/offers}
