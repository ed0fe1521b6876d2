-- Cleans each row of "source", which the including statement defines: the raw columns, and a flag
-- "corrected" that picks the rules. Instants are timestamps without zone, in UTC.
WITH flat AS (
    SELECT source.*, terms,
        intitule AS title,
        coalesce(entreprise.nom, '') AS company_name,
        coalesce(entreprise.description, '') AS company_description,
        upper(regexp_replace(coalesce(typecontrat, ''), edges, '', 'g')) AS contract_type,
        experienceexige AS experience_required,
        coalesce(lieutravail.libelle, '') AS city_raw,
        coalesce(lieutravail.codepostal, '') AS postal_code,
        if(isnan(lieutravail.latitude), NULL, lieutravail.latitude) AS latitude,
        if(isnan(lieutravail.longitude), NULL, lieutravail.longitude) AS longitude,
        coalesce(salaire.libelle, '') AS salary_label,
        lower(coalesce(description, '')) AS lowered,
        regexp_replace(postal_code, edges, '', 'g') AS bare_postal,
        regexp_replace(lieutravail.commune, edges, '', 'g') AS bare_commune,
        nullif(strpos(city_raw, ' - '), 0) AS dash,
        regexp_replace(
            regexp_replace(
                regexp_replace(city_raw[dash + 3:], '(?i)cedex[\s\v\x85\pZ]*\d*', '', 'g'),
                '(?i)\b\d+' || if(corrected, '(er|e)?', 'e?') || '[\s\v\x85\pZ]+arrondissement\b',
                '', 'g'),
            edges, '', 'g') AS bare_city,
        [n FOR n IN regexp_extract_all(
            replace(replace(salary_label, '€', ''), ',', '.'), '\d+(?:\.\d+)?')::DOUBLE[]
         IF n > 100] AS amounts,
        [CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?)?')
            THEN try_cast(t AS TIMESTAMP)
            WHEN regexp_full_match(
                t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d')
            THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ)))
         END FOR t IN [trim(datecreation, ' '), trim(dateactualisation, ' ')]] AS instants
    FROM source, ${cleaning/vocabulary}, (SELECT '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$' AS edges)
)
SELECT *,
    instants[1] AS date_creation,
    instants[2] AS updated_at,
    isoyear(date_creation) AS year,
    week(date_creation) AS week,
    month(date_creation) AS month,
    left(city_raw, dash - 1) AS department_city,
    if(bare_city = '', '', array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(bare_city, '\pL+|\PL+')],
        '')) AS city,
    city || ', ' || department_city || ', France' AS city_geocode,
    CASE
        WHEN lieutravail IS NULL THEN ''
        WHEN lieutravail.codepostal IS NULL AND NOT corrected THEN 'No'
        WHEN length(bare_postal) >= 2 THEN bare_postal[:2]
        ELSE coalesce(regexp_extract(bare_commune, '^\d\d'), '')
    END AS department_api,
    coalesce(department_city, department_api) AS department,
    CASE
        WHEN corrected AND salary_label ILIKE '%annuel%' THEN 1
        WHEN regexp_matches(salary_label, '(?i)mensuel|mois') OR amounts[1] < 15000 THEN 12
        ELSE 1
    END AS factor,
    (factor * amounts[1] + factor * coalesce(amounts[2], amounts[1])) / 2 AS midpoint,
    if(midpoint BETWEEN 15000 AND 300000, midpoint, NULL) AS salary_median,
    if(salary_median IS NULL, NULL, factor * amounts[1]) AS salary_min,
    if(salary_median IS NULL, NULL, factor * coalesce(amounts[2], amounts[1])) AS salary_max,
    [t FOR t IN terms IF CASE
        WHEN corrected AND contains(lowered, t)
        THEN regexp_matches(
            replace(lowered, t, chr(1)), '(^|[^\pL\p{Nd}\x01])\x01($|[^\pL\p{Nd}\x01])')
        ELSE contains(lowered, t)
    END] AS skills,
    len(skills) AS skills_count,
    coalesce(array_to_string(skills, ','), '') AS skill_text,
    regexp_matches(lowered, 'télétravail|teletravail|remote|hybride|travail à distance')
        AS is_remote
FROM flat
