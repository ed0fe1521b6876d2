SELECT id, is_remote FROM ${cleaning/offers}
