SELECT id, * EXCLUDE (id) FROM ${collection/scan_result_pages}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, pos) = 1
