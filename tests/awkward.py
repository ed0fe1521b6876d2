"""A small synthetic dataset of edge cases: nulls, ties, duplicates, hot keys and unusual text."""

from __future__ import annotations

import json
import random

from pyspark.sql import SparkSession

from offerscope.sources.schemas import TABLE_SCHEMAS
from offerscope.sources.tables import table_path
from tests.builders import day, offer, make_response, table

TITLES = [
    None,
    "",
    "Data Analyst",
    "data analyst ",
    'Chef, "data"\\',
    "DBA\r\nde nuit",
    "#1 Cloud",
]
WORDS = [
    "SQL",
    "sql,",
    "Python",
    "PySpark",
    "spark",
    "digitale",
    "git",
    "Power BI",
    "C++",
    "dbt",
    "kafka",
    "TÉLÉTRAVAIL",
    "équipe",
    "🚀",
    "2026",
    "\n",
    "\xa0",
    "x" * 120,
]
EMPLOYERS = [
    None,
    "",
    " ",
    "Acme",
    "ACME\xa0",
    "acme",
    "Brio, S.A.",
    "Éole",
    "Z🚀",
    "Z\uffee",
]
WEB_SITES = [None, None, "", "https://a.example", "https://b.example"]
CONTRACTS = [None, "", "CDI", "CDI", " cdi\t", "CDD", "#MIS", 'A,"B"']
LABELS = [
    None,
    "",
    "France",
    "75 - PARIS 1er Arrondissement",
    "75 - Paris 15e Arrondissement",
    "75 - Paris",
    "06 - NICE CEDEX 2",
    " - Nulle Part",
    "44 - CEDEX",
    "6 - l'île\nverte",
]
COORDINATES = [
    (48.85, 2.35),
    (48.85, 2.35),
    (48.9, 2.4),
    (48.97, 2.45),
    (43.7, 7.26),
    (0.0, 0.0),
    (None, 2.0),
    (float("nan"), 2.0),
    (95.0, 2.0),
    (-17.0, 179.99),
    (-17.0, -179.99),
    (90.0, 0.0),
]
SALARIES = [
    None,
    "",
    "38k",
    "Annuel de 24000 Euros sur 12 mois",
    "Mensuel de 2500,5 à 3000 €",
    "60000 à 40000",
    30_000,
    30_000.5,
    30_001,
    30_099,
    30_100,
    45_000,
    45_000,
    290_000,
]
EDGE_CASE_DATES = [
    None,
    "",
    "04/05/2026",
    "2026-02-30",
    " 2025-12-29 ",
    "2026-10-05T01:30:00+02:00",
]

LOOKUPS = {
    "communes": [
        ("75056", "Paris", "75", "75001", 48.85, 2.35, 2_000_000),
        ("75101", "Paris", "75", "75001", 48.85, 2.35, None),
        ("06088", "NICE", "06", None, 43.71, 7.27, 300_000),
        ("98601", "Bord", "986", None, -17.0, 179.95, 10),
        ("99001", "Pôle", "99", None, 89.9, 100.0, 0),
        ("99002", "Sans Lieu", "99", None, None, None, 5),
    ],
    "departments": [
        ("75", "Paris", "Capitale", 1_000_000),
        ("06", "Côte", "Sud", None),
        ("13", "Delta", "Sud", 500_000),
        ("99", "Ailleurs", "Ailleurs", 0),
    ],
    "skill_aliases": [
        (" C++", "c++", None),
        ("sql", "SQL", None),
        ("sql", "sql", "x"),
        ("sql,", "sql", None),
        ("power bi", "power bi", None),
        ("🚀", "rocket", None),
        ("spark", "spark", None),
        (None, "sql", None),
        (" ", "git", None),
        ("git", None, None),
    ],
    "role_keywords": [
        (2, "DATA", "Données"),
        (1, "chef", "Pilotage"),
        (3, "#", "Autre chose"),
    ],
}


def write_input_tables(spark: SparkSession, data_dir: str) -> None:
    """Write all input tables, skewed so one id, employer and day each cover a third of the rows."""
    rng = random.Random(7)
    offers = [{**_offer(rng), "seq": 10 * n} for n in range(600)]
    offers += rng.sample(offers, 30)
    rng.shuffle(offers)
    pages = [{**_random_response(rng), "page_id": 3 * n} for n in range(40)]
    for name, rows in {"offers_raw": offers, "result_pages": pages, **LOOKUPS}.items():
        table(spark, TABLE_SCHEMAS[name], rows).write.parquet(
            table_path(data_dir, name)
        )


def _offer(rng: random.Random) -> dict:
    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def random_timestamp():
        return skewed_choice(
            rng.choice(EDGE_CASE_DATES), [day(5 * rng.randrange(-5, 70)).isoformat()]
        )

    latitude, longitude = rng.choice(COORDINATES)
    location = {
        "libelle": rng.choice(LABELS),
        "codepostal": rng.choice([None, "", " 75001", "1"]),
        "commune": rng.choice([None, "06088", "2A004", "99002"]),
        "latitude": latitude,
        "longitude": longitude,
    }
    return offer(
        skewed_choice("HOT", [None, "", " 1", *map(str, range(330))]),
        title=rng.choice(TITLES),
        text=skewed_choice(
            rng.choice([None, "sql " * 50]), [" ".join(rng.sample(WORDS, 6))]
        ),
        created=random_timestamp(),
        seen=skewed_choice(70, range(0, 400, 5)),
        company=skewed_choice("Agence", EMPLOYERS),
        url=rng.choice(WEB_SITES) if rng.random() < 0.02 else None,
        contract=rng.choice(CONTRACTS),
        place=None if rng.random() < 0.05 else location,
        pay=rng.choice(SALARIES),
        dateactualisation=random_timestamp(),
        experienceexige=rng.choice([None, "D", "E"]),
        romecode=rng.choice([None, "", "Z1", "Z2"]),
    )


def _random_response(rng: random.Random) -> dict:
    records = [_random_record(_offer(rng), rng) for _ in range(rng.randrange(6))]
    valid_body = json.dumps(
        {"resultats": [*records, None, 7]}, indent=rng.choice([None, 1])
    )
    body = rng.choice(
        [valid_body] * 6
        + [valid_body[:-2], valid_body + "x", None, " ", "{}", "[]", "<html>"]
    )
    return make_response(
        body,
        rng.choice([200] * 6 + [206, 500, None]),
        hour=rng.uniform(0, 5),
        search_id=rng.randrange(6),
        range_start=rng.choice([0, 0, 150, 300, 75]),
    )


def _random_record(row: dict, rng: random.Random) -> dict:
    return {
        "id": rng.choice([row["id"], f"new{rng.randrange(40)}"]),
        "intitule": row["intitule"],
        "description": row["description"],
        "dateCreation": row["datecreation"],
        "dateActualisation": row["dateactualisation"],
        "entreprise": row["entreprise"],
        "typeContrat": row["typecontrat"],
        "lieuTravail": {"libelle": rng.choice(LABELS), "latitude": 48.5},
        "salaire": row["salaire"],
        "extra": rng.choice([1, "un", [[{"profond": None}]], {}]),
    }
