WITH offers AS ${cleaning/offers} SELECT * FROM ${plans/output_sizes}
