WITH firsts AS (SELECT min(page_id) AS page_id FROM ${collection/records} GROUP BY id)
SELECT page_id, search_id, outcome, records,
    (SELECT count(*) FROM firsts WHERE firsts.page_id = page.page_id) AS new_ids
FROM ${collection/outcomes} AS page
