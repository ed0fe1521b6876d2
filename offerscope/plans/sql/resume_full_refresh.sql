WITH offers AS ${plans/swept_offers}
SELECT kind, output_name, row_count, kind = 'csv' AS rewritten FROM ${plans/output_sizes}
UNION ALL
SELECT 'snapshot', unnest(['raw', 'clean']), (SELECT count(*) FROM offers), false
