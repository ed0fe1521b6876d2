"""Explicit input schemas. Columns and nested fields missing from a file are read as null."""

# An offer as returned by the search service. Records also have additional fields, which vary.
OFFER_RECORD_SCHEMA = """
    id string,
    intitule string,
    description string,
    dateCreation string,
    dateActualisation string,
    entreprise struct<nom string, description string, url string>,
    typeContrat string,
    experienceExige string,
    lieuTravail struct<
        libelle string, codePostal string, commune string, latitude double, longitude double
    >,
    salaire struct<libelle string>,
    romeCode string
"""

# Stored tables use the same fields with lowercase names.
OFFER_FIELDS = OFFER_RECORD_SCHEMA.lower()

# One observation of an offer. ``seq`` is the arrival order; rows with equal ``seq`` are duplicates.
RAW_OFFERS_SCHEMA = f"seq bigint, collected_at timestamp, {OFFER_FIELDS}"

# One search service response, as logged by the collector.
RESULT_PAGES_SCHEMA = """
    page_id bigint,
    search_id bigint,
    keywords string,
    range_start int,
    fetched_at timestamp,
    http_status int,
    body string
"""

COMMUNES_SCHEMA = """
    commune_code string,
    commune_name string,
    department_code string,
    postal_code string,
    latitude double,
    longitude double,
    population bigint
"""

DEPARTMENTS_SCHEMA = "department_code string, department_name string, region_name string, workforce bigint"

SKILL_ALIASES_SCHEMA = "term string, skill string, skill_family string"

ROLE_KEYWORDS_SCHEMA = "rule_no bigint, keyword string, role_name string"

TABLE_SCHEMAS = {
    "offers_raw": RAW_OFFERS_SCHEMA,
    "result_pages": RESULT_PAGES_SCHEMA,
    "communes": COMMUNES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "skill_aliases": SKILL_ALIASES_SCHEMA,
    "role_keywords": ROLE_KEYWORDS_SCHEMA,
}
