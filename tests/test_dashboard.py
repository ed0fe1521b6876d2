"""Tests for the dashboard metrics, using hand-computed results for seven input rows."""

import pytest
from pyspark.sql.functions import col

from offerscope.dashboard import drilldown, kpis, measures
from offerscope.plans.layout import WarehouseLayout
from offerscope.plans.outputs import KPI_EXPORTS
from offerscope.workspace import materialize
from tests.builders import build_cleaned_offers, offer, table
from tests.compare import sorted_rows

MARCH = "2026-03-18T09:30:00.000Z"
NEW_YEAR = "2025-12-29T00:00:00.000Z"

ROWS = [
    offer(
        "A",
        text="SQL et PYTHON, TÉLÉTRAVAIL",
        created=MARCH,
        company="Acme",
        contract="CDI",
        place="75 - PARIS",
        pay="Annuel de 40000.0 Euros à 50000.0 Euros",
    ),
    offer(
        "B",
        text="PostgreSQL, Docker",
        created=MARCH,
        company="Acme",
        contract=" cdi ",
        place="75 - Paris 15e Arrondissement",
        pay="Annuel de 60000 Euros à 40000 Euros",
    ),
    offer(
        "C",
        text="Power BI, mode hybride",
        created=NEW_YEAR,
        company="Brio",
        contract="CDD",
        place="69 - Lyon 1er Arrondissement",
        pay="Mensuel de 810 Euros à 1801 Euros",
    ),
    offer(
        "D", created="n/a", place="France", pay="Annuel de 45000 à 65000 sur 12 mois"
    ),
    offer("A", text="Pas de télétravail", company="Brio", contract="LIB", pay=300000),
    offer(
        "E",
        text="Transformation digitale",
        created=MARCH,
        company="Cobalt",
        contract="MIS",
        place="13 - AIX-EN-PROVENCE",
        pay="3000 €",
    ),
    offer(
        "F", text="PowerBI, PySpark", created=NEW_YEAR, company="Cobalt", contract="CDI"
    ),
]

EXPECTED_CSV_LINES = {
    "kpi_top_skills": [
        "skill,nb_offres,pct_offres",
        "sql,2,33.3",
        "docker,1,16.7",
        "git,1,16.7",
        "postgresql,1,16.7",
        "power bi,1,16.7",
        "python,1,16.7",
        "spark,1,16.7",
    ],
    "kpi_salary_overview": [
        "total_offers,offers_with_salary,median_salary,avg_salary,pct_remote",
        "6,4,40500.0,36667.0,33.3",
    ],
    "kpi_geo": [
        "department,nb_offres,median_salary,pct_remote",
        "75,2,47500.0,50.0",
        "13,1,36000.0,0.0",
        "69,1,15666.0,100.0",
        "No,1,,0.0",
    ],
    "kpi_weekly_trend": [
        "year,week,nb_offres,median_salary",
        "2026,1,2,15666.0",
        "2026,12,3,45000.0",
        ",,1,",
    ],
    "kpi_contract_type": [
        "contract_type,nb_offres,pct_offres",
        "CDI,3,50.0",
        "CDD,1,16.7",
        "MIS,1,16.7",
    ],
    "kpi_top_cities": [
        "city,nb_offres,median_salary",
        "Paris,2,47500.0",
        "Aix-En-Provence,1,36000.0",
        "Lyon 1Er Arrondissement,1,15666.0",
    ],
}


@pytest.fixture(scope="module")
def offers(spark):
    return materialize(build_cleaned_offers(spark, ROWS))


@pytest.mark.parametrize("export", KPI_EXPORTS, ids=lambda export: export.name)
def test_kpi_exports_match_expected_bytes(offers, tmp_path, export):
    export.write(offers, WarehouseLayout(str(tmp_path)))
    expected = "".join(f"{line}\n" for line in EXPECTED_CSV_LINES[export.name]).encode(
        "utf-8-sig"
    )
    assert (tmp_path / "exports" / f"{export.name}.csv").read_bytes() == expected


@pytest.mark.parametrize(
    ("figure", "expected"),
    [
        (drilldown.cards, [(6, 40500, 33.3, 3, 3)]),
        (measures.remote_premium, [(30333, 43000, -29.5)]),
        (measures.regional_markets, [("13", 1), ("69", 1), ("No", 1)]),
        (measures.capital_region_share, [(2, 6, 33.3)]),
        (measures.peak_week, [(2026, 12, 3)]),
        (measures.coverage, [(6, 66.7, 0)]),
    ],
)
def test_metrics_match_expected_values(offers, figure, expected):
    assert sorted_rows(figure(offers)) == expected


@pytest.mark.parametrize(
    ("figure", "expected"),
    [
        (kpis.top_skills, []),
        (kpis.contract_split, []),
        (kpis.salary_overview, [(0, 0, None, None, None)]),
        (drilldown.cards, [(0, None, None, 0, 0)]),
        (drilldown.cube, []),
        (measures.remote_premium, [(None, None, None)]),
        (measures.coverage, [(0, None, None)]),
    ],
)
def test_metrics_handle_empty_input(offers, figure, expected):
    assert sorted_rows(figure(offers.filter("id = 'nobody'"))) == expected


def test_cross_filter_in_both_directions(offers):
    filtered_df = measures.filter_offers_by_skills(offers, ["sql", "python", "git"])
    assert sorted_rows(filtered_df.select("id")) == [("A",), ("B",), ("E",)]
    assert sorted_rows(
        measures.compute_filtered_skill_demand(offers, col("is_remote"))
    ) == [
        ("power bi", 1, 50),
        ("python", 1, 50),
        ("sql", 1, 50),
    ]


def test_top_skills_counts_null_ids_in_numerator_only(spark):
    offers = table(
        spark, "id string, skills array<string>", [("a", ["sql"]), (None, ["sql"])]
    )
    assert sorted_rows(kpis.top_skills(offers)) == [("sql", 2, 200)]
    assert sorted_rows(kpis.top_skills(offers.filter("id IS NULL"))) == [
        ("sql", 1, None)
    ]


def test_rounds_half_away_from_zero(spark):
    rows = [("29", i < 5, 30_000.0 + i % 2) for i in range(16)]
    offers = table(
        spark, "department string, is_remote boolean, salary_median double", rows
    )
    assert sorted_rows(kpis.by_department(offers)) == [("29", 16, 30_001, 31.3)]
