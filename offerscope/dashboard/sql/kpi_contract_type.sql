WITH offers AS ${cleaning/offers} SELECT * FROM ${dashboard/contract_split}
