SELECT id, date_creation, year, week, month FROM ${cleaning/offers}
