"""Tests for the cleaning rules, using hand-computed expected values."""

from dataclasses import replace
from datetime import datetime

from offerscope.cleaning import quality
from offerscope.cleaning.offers import (
    CLEAN_COLUMNS,
    clean_offers,
    deduplicate_with_stats,
)
from offerscope.cleaning.rules import CORRECTED_RULES, ORIGINAL_RULES
from offerscope.sources import schemas
from tests.builders import build_cleaned_offers, offer, raw_offers, table
from tests.compare import sorted_rows

NULL_SALARY = (None, None, None)
SALARY_COLUMNS = ("salary_min", "salary_max", "salary_median")


def assert_cleaning_cases(spark, field, cases, columns, rules=ORIGINAL_RULES):
    """Clean one offer per (input, expected values) case and compare the given columns."""
    rows = [
        offer(f"{i:03}", **{field: raw_value}) for i, (raw_value, _) in enumerate(cases)
    ]
    actual = sorted_rows(
        build_cleaned_offers(spark, rows, rules).select("id", *columns)
    )
    assert [(raw_value, row[1:]) for (raw_value, _), row in zip(cases, actual)] == cases


def place(label, postal_code=None, commune=None):
    return {"libelle": label, "codepostal": postal_code, "commune": commune}


def test_parses_salaries(spark):
    cases = [
        ("Annuel de 40000.0 Euros à 50000.0 Euros", (40000, 50000, 45000)),
        ("Annuel de 45000.0 Euros à 65000.0 Euros sur 12.0 mois", NULL_SALARY),
        ("Annuel de 24000.0 Euros sur 12.0 mois", (288000, 288000, 288000)),
        ("Mensuel de 2500,50 Euros à 3000,00 Euros sur 13 mois", (30006, 36000, 33003)),
        ("Mensuel de 810 Euros à 1801 Euros", (9720, 21612, 15666)),
        ("3000 €", (36000, 36000, 36000)),
        ("30€00", (36000, 36000, 36000)),
        ("Horaire de 15.5 Euros sur 12 mois", NULL_SALARY),
        ("45\xa0000 €", NULL_SALARY),
        ("45k-55k", NULL_SALARY),
        ("Mensuel de 1250 Euros", (15000, 15000, 15000)),
        ("Mensuel de 1249 Euros", NULL_SALARY),
        ("Annuel de 300000 Euros", (300000, 300000, 300000)),
        ("Annuel de 300001 Euros", NULL_SALARY),
        ("Annuel de 60000 Euros à 40000 Euros", (60000, 40000, 50000)),
        ("Annuel de 14000 Euros à 20000 Euros", (168000, 240000, 204000)),
        ("Annuel de 15000 Euros", (15000, 15000, 15000)),
        ("Annuel de 40000 à 50000 + prime 5000", (40000, 50000, 45000)),
        ("Grille 100 : 40000", (40000, 40000, 40000)),
        ("9" * 400, NULL_SALARY),
        ("Selon profil", NULL_SALARY),
        (None, NULL_SALARY),
    ]
    assert_cleaning_cases(spark, "pay", cases, SALARY_COLUMNS)


def test_parses_salaries_with_corrected_rules(spark):
    cases = [
        (
            "Annuel de 45000.0 Euros à 65000.0 Euros sur 12.0 mois",
            (45000, 65000, 55000),
        ),
        ("ANNUEL DE 14000 À 20000", (14000, 20000, 17000)),
        ("Annuel de 3000 Euros", NULL_SALARY),
        ("3000 par mois", (36000, 36000, 36000)),
    ]
    assert_cleaning_cases(spark, "pay", cases, SALARY_COLUMNS, CORRECTED_RULES)


def test_parses_locations(spark):
    cases = [
        (place("75 - PARIS", "75001"), ("Paris", "75")),
        (place("75 - Paris 15e Arrondissement", "75015"), ("Paris", "75")),
        (
            place("69 - Lyon 1er Arrondissement", "69001"),
            ("Lyon 1Er Arrondissement", "69"),
        ),
        (place("13 - AIX-EN-PROVENCE", "13100"), ("Aix-En-Provence", "13")),
        (place("92 - NANTERRE CEDEX\xa09", "75008"), ("Nanterre", "92")),
        (place("59 - \tvilleneuve-d'ascq\xa0"), ("Villeneuve-D'Ascq", "59")),
        (place("91 - ÉVRY  l'ŒUF", "91000"), ("Évry  L'Œuf", "91")),
        (place("972 - Fort-de-France", "97200"), ("Fort-De-France", "972")),
        (place("75 - PARIS 08", "75008"), ("Paris 08", "75")),
        (place("78 - Vélizy - Villacoublay", "78140"), ("Vélizy - Villacoublay", "78")),
        (place("44 - CEDEX 1", "44000"), ("", "44")),
        (place(" - Nantes", "44000"), ("Nantes", "")),
        (place("France", None, "33063"), (None, "No")),
        (place("Martinique", " 97200"), (None, "97")),
        (place(None, "", "06088"), (None, "06")),
        (place("Corse", "2", "2A004"), (None, "")),
        (None, (None, "")),
    ]
    assert_cleaning_cases(spark, "place", cases, ["city", "department"])


def test_parses_locations_with_corrected_rules(spark):
    cases = [
        (place("69 - Lyon 1ER Arrondissement"), ("Lyon", "Lyon, 69, France", "69")),
        (place("France", None, "33063"), (None, None, "33")),
        (place("France"), (None, None, "")),
    ]
    assert_cleaning_cases(
        spark, "place", cases, ["city", "city_geocode", "department"], CORRECTED_RULES
    )


def test_extracts_skills_and_remote_flag_from_descriptions(spark):
    cases = [
        ("SQL et PYTHON, python, TÉLÉTRAVAIL", (["python", "sql"], 2, True)),
        ("PostgreSQL, Docker", (["docker", "postgresql", "sql"], 3, False)),
        ("Power BI, mode hybride", (["power bi"], 1, True)),
        ("Transformation digitale", (["git"], 1, False)),
        ("PowerBI, PySpark", (["spark"], 1, False)),
        ("Pas de télétravail", ([], 0, True)),
        ("Travail a distance, te\u0301le\u0301travail", ([], 0, False)),
        ("bla " * 50_000 + "kafka remote", (["kafka"], 1, True)),
        (None, ([], 0, False)),
    ]
    assert_cleaning_cases(spark, "text", cases, ["skills", "skills_count", "is_remote"])


def test_corrected_rules_match_skills_on_word_boundaries(spark):
    cases = [
        ("digitale, tableaux, PostgreSQL", (["postgresql"],)),
        ("digitale et Git", (["git"],)),
        ("PL/SQL_python3 (scikit-learn)", (["scikit-learn", "sql"],)),
        ("éspark 𝐀kafka aws𝐀 🚀dbt", (["dbt"],)),
    ]
    assert_cleaning_cases(spark, "text", cases, ["skills"], CORRECTED_RULES)


def test_custom_skills_are_matched_literally(spark):
    rules = replace(CORRECTED_RULES, skills=("c++", ".net", "a@b", "\\e"))
    cases = [
        ("C++ .NET a@b \\E", ([".net", "\\e", "a@b", "c++"],)),
        ("cc xnet ASP.NET", ([],)),
    ]
    assert_cleaning_cases(spark, "text", cases, ["skills"], rules)


def test_parses_creation_timestamps(spark):
    null_date_fields = (None, None, None, None)
    cases = [
        ("2026-03-18T09:30:00.000Z", (datetime(2026, 3, 18, 9, 30), 2026, 12, 3)),
        (" 2025-12-29 ", (datetime(2025, 12, 29), 2026, 1, 12)),
        ("2021-01-03 23:59:59", (datetime(2021, 1, 3, 23, 59, 59), 2020, 53, 1)),
        ("2026-06-01T01:00:00+02:00", (datetime(2026, 5, 31, 23), 2026, 22, 5)),
        (
            "2026-06-01T00:00:00.1234569999",
            (datetime(2026, 6, 1, 0, 0, 0, 123456), 2026, 23, 6),
        ),
        (
            "1969-12-31T23:59:59.5Z",
            (datetime(1969, 12, 31, 23, 59, 59, 500000), 1970, 1, 12),
        ),
        ("2026-02-30", null_date_fields),
        ("2026-06-01T24:00:00Z", null_date_fields),
        ("2026-06-01T10:00:60Z", null_date_fields),
        ("2026-06-01T10:00", null_date_fields),
        ("2026-06-01\n", null_date_fields),
        ("0000-01-01", null_date_fields),
        ("2026", null_date_fields),
        ("04/05/2026", null_date_fields),
        (None, null_date_fields),
    ]
    assert_cleaning_cases(
        spark, "created", cases, ["date_creation", "year", "week", "month"]
    )


def test_normalizes_contract_codes(spark):
    cases = [("\xa0cdi\t", ("CDI",)), ("x y", ("X Y",)), (" ", ("",)), (None, ("",))]
    assert_cleaning_cases(spark, "contract", cases, ["contract_type"])


def test_retains_offer_with_all_null_fields(spark):
    (row,) = clean_offers(raw_offers(spark, [offer(None)])).collect()
    assert tuple(row.asDict()) == CLEAN_COLUMNS
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "company_name": "",
        "company_description": "",
        "contract_type": "",
        "city_raw": "",
        "postal_code": "",
        "department_api": "",
        "department": "",
        "salary_label": "",
        "skills": [],
        "skills_count": 0,
        "is_remote": False,
    }


def test_deduplication_keeps_first_record_per_exact_id(spark):
    raw_df = raw_offers(
        spark,
        [
            offer("a", title="later", seq=9, seen=0),
            offer("a", title=None, seq=2, seen=7),
            offer("a", title=None, seq=2, seen=7),
            offer("A", title="upper", seq=3),
            offer("", title="empty", seq=4),
            offer(None, title="second without id", seq=6),
            offer(None, title="first without id", seq=5),
        ],
    )
    expected = [
        ("", "empty", 1),
        ("A", "upper", 1),
        ("a", None, 3),
        (None, "first without id", 2),
    ]
    assert (
        sorted_rows(deduplicate_with_stats(raw_df).select("id", "intitule", "raw_rows"))
        == expected
    )
    assert sorted_rows(clean_offers(raw_df).select("id", "title")) == [
        row[:2] for row in expected
    ]


def test_invalid_offers_list_failed_quality_checks(spark):
    valid_fields = {"created": 0, "place": "75 - Paris"}
    rows = [
        offer("sound", **valid_fields, pay="À convenir"),
        offer("", **valid_fields, pay="38k"),
        offer("b", place="XX - CEDEX", pay="60000 à 40000"),
        offer("c", created=0, place={"libelle": "75 - Paris", "latitude": 48.0}),
    ]
    departments = table(
        spark, schemas.DEPARTMENTS_SCHEMA, [("75", "Paris", "Capitale", 1)]
    )
    invalid_df = quality.find_invalid_offers(raw_offers(spark, rows), departments)
    assert sorted_rows(invalid_df.select("id", "salaire.libelle", "faults")) == [
        ("", "38k", ["missing_id", "unread_salary"]),
        (
            "b",
            "60000 à 40000",
            ["no_date", "no_city", "unknown_department", "reversed_salary"],
        ),
        ("c", None, ["bad_coordinates"]),
    ]


def test_reconciliation_detects_fact_table_mismatches(spark):
    offers = table(
        spark, "id string, skills_count long", [("a", 2), ("b", 0), ("b", 0), (None, 1)]
    )
    skills = table(
        spark, "id string, skill string", [("a", "sql"), ("z", "git"), (None, "sql")]
    )
    assert quality.reconcile_fact_tables(offers, skills).first().asDict() == {
        "fact_offers_rows": 4,
        "fact_offer_skills_rows": 3,
        "repeated_ids": 1,
        "orphan_ids": 1,
        "miscounted_ids": 1,
    }
