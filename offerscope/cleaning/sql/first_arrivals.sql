SELECT * FROM offers_raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
