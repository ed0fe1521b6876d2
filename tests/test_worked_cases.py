"""End-to-end query tests on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from offerscope.registry import get_all_queries
from offerscope.sources import schemas
from offerscope.sources.tables import table_path
from tests.builders import day, offer, make_response, raw_offers, result_pages, table
from tests.compare import sorted_rows

PARIS, LYON = "75 - Paris", "69 - Lyon"


@pytest.fixture
def query(spark, tmp_path):
    """Return a helper that writes offers, pages and lookup tables to Parquet and runs a query."""

    def run_query(name, offers=(), pages=(), **lookups):
        tables = {
            name: table(spark, schemas.TABLE_SCHEMAS[name], rows)
            for name, rows in lookups.items()
        }
        tables["offers_raw"] = raw_offers(spark, list(offers))
        tables["result_pages"] = result_pages(spark, list(pages))
        for table_name, df in tables.items():
            pq.write_table(df.toArrow(), table_path(str(tmp_path), table_name))
        return get_all_queries()[name](spark, str(tmp_path)).toArrow()

    return run_query


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def at(latitude, longitude, **fields):
    return {"latitude": latitude, "longitude": longitude, **fields}


def on(day_offset):
    return day(day_offset).date()


def test_audit_dedup_counts_null_ids_as_one_record(query):
    pages = [
        make_response([{"id": "a"}, {"id": "A"}, {}]),
        make_response([{"id": "a"}, {"id": None}]),
    ]
    pages.append(make_response([{"id": "b"}], 500))
    assert sorted_rows(query("audit_dedup", pages=pages)) == [(5, 3, 2)]


def test_audit_clean_uses_first_record_per_id(query):
    first_offer = offer("a", text="sql git", pay=40_000, seq=1)
    offers = [
        first_offer,
        first_offer,
        offer("a", text="remote"),
        offer(None, text="aws remote"),
        offer(None),
    ]
    assert sorted_rows(query("audit_clean", offers)) == [(5, 13, 2, 3, 1, 2, 1, 3)]


def test_keyword_yield_reports_zeros_for_search_without_results(query):
    pages = [
        make_response([{"id": "a"}, {"id": "a"}, {"id": "b"}, {}], keywords="sql"),
        make_response([{"id": "b"}], keywords=None),
        make_response([], keywords="cobol"),
        make_response([{"id": "c"}], 500, keywords="cobol"),
    ]
    assert sorted_rows(query("search_keyword_yield", pages=pages)) == [
        ("cobol", 2, 0, 0, 0),
        ("sql", 1, 4, 2, 1),
        (None, 1, 1, 1, 0),
    ]


def test_rule_change_impact(query):
    offers = [
        offer(None, text="digital sql", place="69 - Lyon 1er Arrondissement"),
        offer("a", text="git", place=LYON, pay="Annuel de 24000 Euros sur 12 mois"),
        offer("b", place={"commune": "13001"}),
    ]
    assert sorted_rows(query("rule_change_impact", offers)) == [
        ("city", "Lyon", 1, 2, 1, 0),
        ("city", "Lyon 1Er Arrondissement", 1, 0, 0, 1),
        ("department", "13", 0, 1, 1, 0),
        ("department", "No", 1, 0, 0, 1),
        ("salary_band", "20000", 0, 1, 1, 0),
        ("salary_band", "280000", 1, 0, 0, 1),
        ("skill", "git", 2, 1, 0, 1),
    ]


def test_salary_label_patterns(query):
    labels = [
        "Annuel de 40000,5 Euros",
        " ANNUEL\xa0de  30000 euros",
        "Annuel de 900000 Euros",
    ]
    offers = [
        offer(str(i), pay=label)
        for i, label in enumerate([*labels, "1.2.3k", " ", None])
    ]
    assert sorted_rows(query("salary_label_patterns", offers)) == [
        ("#.#k", 1, 0, None, None),
        ("annuel de # euros", 3, 2, 30_000, 40_000.5),
    ]


def test_map_points_drop_missing_coordinates_without_validating_range(query):
    points = [
        (48.5, 2.5),
        (48.5, 2.5),
        (0.0, 0.0),
        (99.0, 2.5),
        (math.nan, 1.0),
        (None, 1.0),
    ]
    offers = [offer(str(i), place=at(*point)) for i, point in enumerate(points)]
    assert sorted_rows(query("kpi_map_points", offers)) == [
        (0, 0, 1),
        (48.5, 2.5, 2),
        (99, 2.5, 1),
    ]


def test_geo_contract_and_weekly_kpis_are_sorted(query):
    offers = [
        offer("a", place="13 - Arles", contract="MIS", created=7),
        offer("b", place=PARIS, contract="CDI"),
        offer("c", place=PARIS, contract="CDD", created=-14),
        offer("d", place="06 - Nice", contract="MIS", created=0),
    ]
    assert query("kpi_geo", offers)["department"].to_pylist() == ["75", "06", "13"]
    assert query("kpi_contract_type", offers)["contract_type"].to_pylist() == [
        "MIS",
        "CDD",
        "CDI",
    ]
    assert query("kpi_weekly_trend", offers)["week"].to_pylist() == [52, 2, 3, None]


def test_dashboard_cube_treats_empty_string_as_distinct_value(query):
    offers = [
        offer("a", place=PARIS, contract="CDI", company="Acme", pay=30_000),
        offer("b", place=PARIS, contract="CDI", company="ACME", pay=40_001),
        offer("c", place=PARIS, company=""),
    ]
    expected_metrics = {
        "CDI": (2, 2, 35_000.5, 2, 1),
        "": (1, 0, None, 0, 1),
        None: (3, 2, 35_000.5, 2, 1),
    }
    assert set(sorted_rows(query("dashboard_cube", offers))) == {
        (department, contract, remote, *values)
        for department in ("75", None)
        for contract, values in expected_metrics.items()
        for remote in (False, None)
    }


def test_regional_rollup_counts_each_department_workforce_once(query):
    departments = [
        ("75", "P", "Nord", 200_000),
        ("77", "S", "Nord", None),
        ("13", "B", "Sud", 0),
    ]
    offers = [
        offer("a", place=PARIS, pay=30_000),
        offer("b", place=PARIS, pay=50_000),
        offer("c", place="77 - Melun", pay=70_000),
        offer("d", place="99 - Ailleurs", pay=90_000),
    ]
    assert sorted_rows(query("regional_rollup", offers, departments=departments)) == [
        ("country", None, None, 3, 50_000, 200_000, 1.5),
        ("department", "Nord", "75", 2, 40_000, 200_000, 1.0),
        ("department", "Nord", "77", 1, 70_000, None, None),
        ("department", "Sud", "13", 0, None, 0, None),
        ("region", "Nord", None, 3, 50_000, 200_000, 1.5),
        ("region", "Sud", None, 0, None, 0, None),
    ]


def test_weekly_trend_fills_gaps_across_year_boundary(query):
    day_offsets = [-14, -7.01, 0, 14, 14, 20.9, None]
    offers = [
        offer(str(i), place=PARIS, created=created)
        for i, created in enumerate(day_offsets)
    ]
    assert sorted_rows(
        query("weekly_trend_by_department", [*offers, offer("x", created=0)])
    ) == [
        ("75", on(-14), 2, 2.0, None, 2),
        ("75", on(-7), 0, 1.0, -2, 2),
        ("75", on(0), 1, 1.0, 1, 3),
        ("75", on(7), 0, 0.75, -1, 3),
        ("75", on(14), 3, 1.0, 3, 6),
    ]


def test_diff_collections_skips_days_with_only_null_ids(query):
    seen_days = {"a": [21, 0, 0.9], "b": [0, 7], "c": [7, 21], None: [14]}
    offers = [
        offer(offer_id, seen=seen)
        for offer_id in seen_days
        for seen in seen_days[offer_id]
    ]
    assert sorted_rows(query("diff_collections", offers)) == [
        (on(0), 2, 2, 0, 0, 0),
        (on(7), 2, 1, 1, 0, 1),
        (on(21), 2, 0, 1, 1, 1),
    ]


def test_survival_treats_open_offers_as_censored(query):
    spans = {"a": (0, 6), "b": (21, 21), "c": (0, 7), "d": (0, 21)}
    offers = [
        offer(offer_id, seen=seen, contract="CDI")
        for offer_id in spans
        for seen in spans[offer_id]
    ]
    assert sorted_rows(query("offer_survival", offers)) == approx_rows(
        [
            ("CDI", 1, 4, 1, 1, 0.75),
            ("CDI", 2, 2, 1, 0, 0.375),
            ("CDI", 4, 1, 0, 1, 0.375),
        ]
    )


def test_open_offers_daily_includes_start_and_end_dates(query):
    spans = [
        ("a", 0, 1),
        ("a", 0, 2),
        ("b", 1.9, 1),
        ("c", 5, 5),
        ("d", 9, 8),
        (None, 0, 9),
    ]
    offers = [
        offer(offer_id, place=PARIS, created=created, seen=seen)
        for offer_id, created, seen in spans
    ]
    assert sorted_rows(query("open_offers_daily", offers)) == [
        ("75", on(0), 1, 1, 0),
        ("75", on(1), 2, 1, 1),
        ("75", on(2), 1, 0, 1),
        ("75", on(5), 1, 1, 1),
    ]


def test_demand_by_vacancy_offer_counts_match_top_skills_kpi(query):
    repost_fields = {"company": "Acme", "title": "DBA", "place": PARIS}
    offers = [
        offer("a", **repost_fields, created=0, text="sql"),
        offer("b", **repost_fields, created=9, text="sql git"),
        offer("undated", **repost_fields, text="sql"),
        offer(None, **repost_fields, created=0, text="sql"),
    ]
    actual = sorted_rows(query("skill_demand_by_vacancy", offers))
    assert actual == [("git", 1, 1, 1), ("sql", 4, 3, 4 / 3)]
    assert [row[:2] for row in sorted_rows(query("kpi_top_skills", offers))] == [
        r[:2] for r in actual
    ]


def test_cooccurrence_lift_includes_offers_without_skills(query):
    texts = ["sql git", "sql git aws", "sql", "digital", None]
    offers = [offer(str(i), text=text) for i, text in enumerate(texts)]
    assert sorted_rows(query("skill_cooccurrence", offers)) == approx_rows(
        [
            ("aws", "git", 1, 1, 2, 5 / 2, 1 / 2),
            ("aws", "sql", 1, 1, 3, 5 / 3, 1 / 3),
            ("git", "sql", 2, 2, 3, 5 / 3, 2 / 3),
        ]
    )


def test_monthly_trend_ranks_ties_equally_and_has_null_previous_share_after_gap(query):
    text_by_date = {
        "2025-12-29": "sql git",
        "2026-01-31": "sql",
        "2026-01-01": "",
        "2026-03-01": "",
    }
    offers = [
        offer(created, created=created, text=text)
        for created, text in text_by_date.items()
    ]
    assert sorted_rows(
        query("skill_monthly_trend", [*offers, offer("undated", text="aws")])
    ) == [
        (date(2025, 12, 1), "git", 1, 1.0, 1, None),
        (date(2025, 12, 1), "sql", 1, 1.0, 1, None),
        (date(2026, 1, 1), "git", 0, 0.0, 2, 1.0),
        (date(2026, 1, 1), "sql", 1, 0.5, 1, 1.0),
        (date(2026, 3, 1), "git", 0, 0.0, 1, None),
        (date(2026, 3, 1), "sql", 0, 0.0, 1, None),
    ]


def test_top_skills_keeps_five_per_department_and_breaks_ties_by_name(query):
    offers = [
        offer("a", place=PARIS, text="sql nlp llm git gcp aws"),
        offer("b", place=PARIS, text="sql"),
        offer("c", place=LYON, text="aws"),
        offer("d", place=LYON),
        offer("nowhere", text="sql"),
    ]
    assert sorted_rows(query("top_skills_by_department", offers)) == [
        ("69", 1, "aws", 1, 0.5, 1.0),
        ("75", 1, "sql", 2, 1.0, 2.0),
        ("75", 2, "aws", 1, 0.5, 1.0),
        ("75", 3, "gcp", 1, 0.5, 2.0),
        ("75", 4, "git", 1, 0.5, 2.0),
        ("75", 5, "llm", 1, 0.5, 2.0),
    ]


def test_emerging_terms_require_five_recent_offers(query):
    texts = ["Polars polars, sql 2026 go java rust"] * 4 + ["POLARS java"]
    offers = [
        offer(str(i), created="2026-10-05", text=text) for i, text in enumerate(texts)
    ]
    offers += [
        offer("old", created="2026-10-04T23:59:59Z", text="java"),
        offer("?", text="rust"),
    ]
    actual = sorted_rows(query("emerging_terms", offers))
    assert actual == approx_rows([("java", 5, 1, 1), ("polars", 5, 0, 2)])


def test_salary_premium_is_null_for_skill_in_every_offer_with_salary(query):
    skill_salaries = [
        ("sql git", 60_000),
        ("sql", 30_000),
        ("sql", 50_000),
        ("aws", None),
    ]
    offers = [
        offer(str(i), text=text, pay=salary)
        for i, (text, salary) in enumerate(skill_salaries)
    ]
    assert sorted_rows(query("skill_salary_premium", offers)) == [
        ("git", 1, 2, 60_000, 40_000, 1.5, True),
        ("sql", 3, 0, 50_000, None, None, True),
    ]


def test_benchmarks_use_lowest_numbered_rule_and_interpolate_percentiles(query):
    rules = [(2, "data", "Données"), (1, "DATA ENG", "Ingénieur")]
    offers = [
        offer("a", title="Data Engineer", pay=40_000, experienceexige="E"),
        offer("b", title="big data eng.", pay=50_000, experienceexige="E"),
        offer("c", title="Data  Engineer", pay=30_000),
        offer("d"),
    ]
    assert sorted_rows(
        query("role_salary_benchmarks", offers, role_keywords=rules)
    ) == approx_rows(
        [
            ("Autre", None, 1, 0, *[None] * 5, True),
            ("Données", None, 1, 1, *[30_000] * 5, True),
            ("Ingénieur", "E", 2, 2, 41_000, 42_500, 45_000, 47_500, 49_000, True),
        ]
    )


def test_salary_outliers_must_exceed_five_mads_in_group_of_at_least_ten(query):
    salaries = [
        35_000,
        39_000,
        39_000,
        40_000,
        40_000,
        40_000,
        40_000,
        41_000,
        41_000,
        45_001,
    ]
    offers = [
        offer(f"cdi{n}", contract="CDI", pay=salary)
        for n, salary in enumerate(salaries)
    ]
    offers += [
        offer(f"cdd{n}", contract="CDD", pay=salary)
        for n, salary in enumerate(salaries[1:])
    ]
    assert sorted_rows(query("salary_outliers", offers)) == [
        ("cdi9", "Annuel de 45001 Euros", 45_001, 40_000, 1000),
    ]


def test_employer_profiles(query):
    offers = [
        offer(
            "a",
            company="Acme",
            place=PARIS,
            created=3,
            pay=30_000,
            text="sql nlp git remote",
        ),
        offer("b", company="Acme", place=PARIS, created=1, pay=40_000, text="sql aws"),
        offer("c", company="Acme", place=LYON),
        offer("d", company="Acme"),
        offer("e", company="ACME"),
        offer("f", company=""),
    ]
    assert sorted_rows(query("employer_profiles", offers)) == [
        ("ACME", 1, 0, None, None, None, 0.0, ""),
        ("Acme", 4, 2, day(1), day(3), 35_000, 0.25, "sql,aws,git"),
    ]


def test_employers_are_grouped_transitively_by_normalized_name_and_url(query):
    employers = [
        ("b  sa", None),
        ("B SA ", "x"),
        ("Zed", "x"),
        ("Zed", "y"),
        ("Éo", "y"),
    ]
    employers += [("Solo", ""), ("Uno", ""), (" ", "x")]
    offers = [offer("a", company=name, url=url) for name, url in employers]
    grouped = [(name, "B SA ", 4) for name in ("b  sa", "B SA ", "Zed", "Éo")]
    singletons = [("Solo", "Solo", 1), ("Uno", "Uno", 1)]
    assert sorted_rows(query("employer_groups", offers)) == sorted(grouped + singletons)


def test_fill_missing_coordinates_uses_first_matching_rule(query):
    communes = [
        ("75002", "PARIS", "75", None, 48.0, 2.0, 900),
        ("75001", "Paris", "75", None, 49.0, 3.0, None),
        ("75003", "Paris", "75", None, 47.0, 1.0, 900),
        ("75004", "Paris", "75", None, 0.0, 0.0, 5000),
    ]
    offers = [
        offer("given", place=at(45.0, 0.0, commune="75001")),
        offer("code", place=at(0.0, 0.0, commune="75001", libelle=PARIS)),
        offer("name", place=at(91.0, 2.0, commune="75004", libelle=PARIS)),
        offer("none", place=at(math.nan, 2.0, libelle="75 - Pàris")),
    ]
    assert sorted_rows(
        query("fill_missing_coordinates", offers, communes=communes)
    ) == [
        ("code", "commune", "75001", 49, 3),
        ("given", "given", None, 45, 0),
        ("name", "city", "75002", 48, 2),
        ("none", "none", None, None, None),
    ]


def test_map_grid_floors_cell_indices(query):
    offers = [
        offer("a", place=at(48.0, -0.25), text="remote"),
        offer("b", place=at(48.125, -0.125)),
        offer("c", place=at(0.0, 0.0)),
    ]
    assert sorted_rows(query("map_grid_levels", offers)) == [
        (1, 48, -1, 2, 1, 48.0625, -0.1875),
        (4, 192, -1, 2, 1, 48.0625, -0.1875),
        (16, 768, -4, 1, 1, 48.0, -0.25),
        (16, 770, -2, 1, 0, 48.125, -0.125),
        (64, 3072, -16, 1, 1, 48.0, -0.25),
        (64, 3080, -8, 1, 0, 48.125, -0.125),
    ]


def test_hotspots_connect_diagonally_but_not_through_sparse_cells(query):
    cell_counts = {(16, 17): 3, (17, 16): 3, (18, 16): 2, (19, 16): 4}
    offers = [
        offer(f"{y} {x} {n}", place=at(y / 16, x / 16))
        for (y, x), count in cell_counts.items()
        for n in range(count)
    ]
    assert sorted_rows(query("hiring_hotspots", offers)) == [
        (16, 17, 2, 6, 16.5 / 16, 16.5 / 16),
        (19, 16, 1, 4, 19 / 16, 1.0),
    ]


def test_search_requires_all_terms_and_ignores_accents(query):
    offers = [
        offer(None, title="Ingénieur", text="SQL, sql"),
        offer("a", title="INGE\u0301NIEUR sql", text="sql"),
        offer("b", title="Señor", text="sql 한"),
        offer("c", text="un deux trois"),
    ]
    searches = [
        "sql ingenieur SQL",
        "senor \u1112\u1161\u11ab",
        "sql cobol",
        "++",
        None,
    ]
    actual = sorted_rows(
        query(
            "search_offers",
            offers,
            [make_response([], keywords=search) for search in searches],
        )
    )
    expected_score = math.log(2) + math.log(1 + 1.5 / 3.5) * 4.4 / 3.2
    assert actual == approx_rows(
        [
            (searches[1], 1, "b", "Señor", 2 * math.log(1 + 3.5 / 1.5), 1),
            (searches[0], 1, "a", "INGE\u0301NIEUR sql", expected_score, 2),
            (searches[0], 2, None, "Ingénieur", expected_score, 2),
        ]
    )


def test_pay_index_is_unaffected_by_role_mix_changes(query):
    postings = [
        ("01", "Testeur"),
        ("01", "Testeur"),
        ("02", "Architecte"),
        ("02", "Architecte"),
    ]
    salary_by_title = {"Testeur": 20_000, "Architecte": 80_000}
    offers = [
        offer(
            str(i), created=f"2026-{month}-01", title=title, pay=salary_by_title[title]
        )
        for i, (month, title) in enumerate(postings)
    ]
    offers.append(offer("undated", title="Testeur", pay=90_000))
    actual = sorted_rows(
        query("posted_pay_index", offers, role_keywords=[(1, "test", "Testeur")])
    )
    assert [row[0] for row in actual] == [date(2026, 1, 1), date(2026, 2, 1)]
    assert [row[1:] for row in actual] == approx_rows(
        [(2, 50, 100, 50, True), (2, 200, 100, 200, True)]
    )


def test_undeclared_fields_preserve_value_types_at_any_depth(query):
    record = {
        "id": "a",
        "ID": "2",
        "pos": 35,
        "salaire": {"libelle": "x", "commentaire": " é "},
        "a/b~": [[[[[{"": True}]]]], None, [], {}, -0.5],
    }
    actual = query(
        "extract_undeclared_fields",
        pages=[make_response([record, {"id": "a", "later": 1}])],
    )
    assert [row[3:] for row in sorted_rows(actual)] == [
        ("/ID", "string", "2", None, None),
        ("/a~1b~0/0/0/0/0/0/", "boolean", None, None, True),
        ("/a~1b~0/4", "number", None, -0.5, None),
        ("/pos", "number", None, 35, None),
        ("/salaire/commentaire", "string", " é ", None, None),
    ]
