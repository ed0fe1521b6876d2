"""Tests for market analyses, using hand-written cases and exact baselines for sketch estimates."""

from datetime import timedelta

import numpy as np
import pandas as pd

from offerscope.market import (
    dictionary,
    employers,
    lifecycle,
    queries,
    remote_policy,
    skills,
    vacancies,
)
from offerscope.sources import schemas
from offerscope.sqltext import statement
from tests.builders import build_cleaned_offers, day, offer, raw_offers, table
from tests.compare import sorted_rows, run_sql


def extract_remote_policies(spark, cases):
    """Classify each case's text and return (text, remote policy, remote days) tuples."""
    offers = build_cleaned_offers(
        spark, [offer(f"{i:02}", text=text) for i, (text, *_) in enumerate(cases)]
    )
    actual = sorted_rows(
        remote_policy.classify(offers).select("id", "remote_policy", "remote_days")
    )
    return [(text, *row[1:]) for (text, *_), row in zip(cases, actual)]


def test_dictionary_terms_match_literally_and_may_overlap(spark, either_size):
    skill_by_alias = {
        "c++": "c++",
        "c": "c",
        ".net": ".net",
        "++": "plus",
        "Spark SQL ": "spark",
        "sql": "spark",
        "a-a": "echo",
        "r": "r",
        "(x|y)*": "pattern",
    }
    aliases = table(
        spark,
        schemas.SKILL_ALIASES_SCHEMA,
        [*skill_by_alias.items(), ("SQL", "SPARK"), (" ", "x")],
    )
    rows = [
        ("1", "C++, .NET"),
        ("2", "ASP.NET, c++11, rust, x"),
        ("3", "Spark SQL; spark sql ++"),
        ("4", "Spark\xa0SQL xa-a-a (x|y)*"),
        ("5", None),
        (None, "R"),
    ]
    offers = table(spark, "id string, description string", rows)
    assert sorted_rows(dictionary.tag_by_dictionary(offers, aliases)) == [
        ("1", ".net", 1),
        ("1", "c", 1),
        ("1", "c++", 1),
        ("2", "c", 1),
        ("3", "plus", 1),
        ("3", "spark", 2),
        ("4", "echo", 1),
        ("4", "pattern", 1),
        ("4", "spark", 1),
        (None, "r", 1),
    ]


def test_remote_policy_handles_negation_and_context(spark):
    cases = [
        ("Poste en full remote, 2 rencontres par an.", "full_remote", 5),
        ("Télétravail à 100 %", "full_remote", 5),
        ("Full remote avec 2 jours par mois au siège.", "full_remote", 5),
        ("Jusqu’à 3 jours de te\u0301le\u0301travail.", "hybrid", 3),
        ("Deux jours de <b>télétravail</b>. Prime de télétravail.", "hybrid", 2),
        ("Rythme hybride, 4 jours au bureau.", "hybrid", 1),
        ("Pas de full remote, mais 1 jour de télétravail.", "hybrid", 1),
        ("Vous serez basé dans nos locaux. Télétravail partiel.", "hybrid", None),
        ("Travail a distance à discuter.", "negotiable", None),
        ("Pas de télétravail. Télétravail désormais ouvert.", "negotiable", None),
        ("PAS DE TÉLÉTRAVAIL sur ce poste.", "refused", 0),
        ("Le télétravail n'est pas possible.", "refused", 0),
        ("Poste non éligible au télétravail", "refused", 0),
        ("100% présentiel", "refused", 0),
        ("Présence sur site attendue.", "on_site", 0),
        ("Véhicule hybride, cloud hybride et Remote Desktop.", "not_mentioned", None),
        ("Nous travaillons 4 jours par semaine.", "not_mentioned", None),
        (None, "not_mentioned", None),
        ("Nous ne proposons pas le télétravail.", "refused", 0),
        ("Le télétravail ne sera pas possible.", "refused", 0),
        ("Le télétravail n'est malheureusement pas possible.", "refused", 0),
        ("Aucune possibilité de faire du télétravail.", "refused", 0),
        ("2,5 jours de télétravail par semaine.", "hybrid", 2.5),
        ("1.5 jours de télétravail par semaine.", "hybrid", 1.5),
        ("Télétravail et 5 jours de RTT.", "negotiable", None),
        ("Télétravail possible après 5 jours de formation.", "negotiable", None),
    ]
    assert extract_remote_policies(spark, cases) == cases


def test_remote_policy_handles_alternative_phrasings(spark):
    cases = [
        ("Ce poste ne peut pas être exercé en télétravail.", "refused", 0),
        ("L’entreprise n’autorise plus le télétravail.", "refused", 0),
        ("Télétravail : non", "refused", 0),
        ("Télétravail non envisageable pour des raisons de sécurité.", "refused", 0),
        ("Il est impossible de télétravailler sur cette mission.", "refused", 0),
        ("Mutuelle, tickets restaurant, sans télétravail.", "refused", 0),
        ("Aucun jour de télétravail n'est prévu.", "refused", 0),
        ("Le télétravail n'est pas obligatoire.", "negotiable", None),
        ("Nous ne sommes pas opposés au télétravail.", "negotiable", None),
        ("Le télétravail n'est pas exclu.", "negotiable", None),
        ("Pas de déplacements grâce au télétravail.", "negotiable", None),
        (
            "Vous ne ferez pas d'astreintes et le télétravail est encouragé.",
            "negotiable",
            None,
        ),
        ("Télétravail possible, 25 jours de congés.", "negotiable", None),
        ("Télétravail et semaine de 4 jours.", "negotiable", None),
        ("Télétravail (3j/semaine).", "hybrid", 3),
        ("Télétravail autorisé à hauteur de deux jours hebdomadaires.", "hybrid", 2),
        ("Une journée par semaine en télétravail.", "hybrid", 1),
        ("3 jours sur site, 2 jours à distance.", "hybrid", 2),
        ("5 jours de RTT et 2 jours de télétravail.", "hybrid", 2),
        ("Le full remote n'est pas possible : 2 jours de télétravail.", "hybrid", 2),
        ("Pas plus de 2 jours de télétravail.", "hybrid", 2),
        ("Télétravail 5 jours sur 5.", "full_remote", 5),
    ]
    assert extract_remote_policies(spark, cases) == cases


def test_remote_salary_excludes_offers_refusing_remote_work(spark):
    rows = [
        offer("a", text="Full remote.", pay=50_000),
        offer("b", text="100 % télétravail", pay=60_001),
        offer("c", text="Pas de télétravail.", pay=30_000),
        offer(None, text="Véhicule hybride."),
        offer("d"),
    ]
    assert sorted_rows(
        remote_policy.pay_by_policy(build_cleaned_offers(spark, rows))
    ) == [
        ("full_remote", 2, 2, 2, 55_000.5),
        ("not_mentioned", 2, 0, 1, None),
        ("refused", 1, 1, 1, 30_000),
    ]


def test_reverted_values_start_new_version(spark):
    titles = ["x", "x", None, None, None, "x"]
    rows = [
        offer("a", title=title, seen=i, seq=9 - i) for i, title in enumerate(titles)
    ]
    history = lifecycle.build_version_history(
        raw_offers(spark, [*rows, rows[0], offer(None, seq=99)])
    )
    versions = history.select(
        "version_no", "title", "valid_from", "valid_to", "sightings"
    )
    assert sorted_rows(versions) == [
        (1, "x", day(0), day(2), 2),
        (2, None, day(2), day(5), 3),
        (3, "x", day(5), None, 1),
    ]


def test_reposts_cluster_transitively_across_time_and_match_types(spark):
    repost_fields = {"company": "Acme", "title": "DBA", "place": "75 - Paris"}
    long_text = "é" * 200
    rows = [
        offer("z first", **repost_fields, created=0),
        offer("on the limit", **repost_fields, created=45, text=long_text),
        offer(
            "relay", company="Agence", place="75 - PARIS", created=80, text=long_text
        ),
        offer("too late", **repost_fields, created=90.001),
        offer(
            "elsewhere",
            **{**repost_fields, "place": "69 - Lyon"},
            created=0,
            text=long_text,
        ),
        offer("short 1", place="75 - Paris", created=0, text=long_text[1:]),
        offer("short 2", place="75 - Paris", created=0, text=long_text[1:]),
        offer("undated", **repost_fields),
    ]
    singleton_ids = ["elsewhere", "short 1", "short 2", "too late"]
    assert sorted_rows(
        vacancies.cluster_reposts(build_cleaned_offers(spark, rows))
    ) == sorted(
        [(offer_id, offer_id, 1) for offer_id in singleton_ids]
        + [
            (offer_id, "z first", 3)
            for offer_id in ("on the limit", "relay", "z first")
        ]
    )


def test_concentration_handles_ties_at_half_market_cutoff(spark):
    company_names = ["B"] * 3 + ["A"] * 3 + list("cdefghij")
    offers = table(
        spark,
        "department string, company_name string",
        [("75", name) for name in company_names],
    )
    row = employers.compute_concentration(offers).first()
    assert (row.nb_offres, row.employers) == (14, 10)
    assert (row.top_employer, row.employers_for_half) == ("A", 3)


def test_mines_frequent_itemsets_and_flags_closed_itemsets(spark):
    skill_lists = [["a", "b", "c"]] * 3 + [["a", "b"], ["c", "d"], ["c", "d"], []]
    offers = table(spark, "skills array<string>", [(items,) for items in skill_lists])
    assert sorted_rows(skills.mine_frequent_itemsets(offers)) == [
        ("a,b", 2, 4, True),
        ("a,b,c", 3, 3, True),
        ("a,c", 2, 3, False),
        ("b,c", 2, 3, False),
    ]
    assert sorted_rows(skills.mine_frequent_itemsets(offers.limit(2))) == []


def test_approx_active_employer_counts_are_within_tolerance(spark, either_dir):
    offers = run_sql(
        f"""SELECT department, company_name, date_trunc('week', date_creation)::DATE AS monday
            FROM ({statement("cleaning/offers")})
            WHERE department <> '' AND company_name <> '' AND monday IS NOT NULL""",
        either_dir,
    ).to_pandas()
    actual = sorted_rows(queries.approx_active_employers(spark, either_dir))

    department_weeks = set(zip(offers.department, offers.monday))
    assert {row[:2] for row in actual} == department_weeks | {
        (None, week_start) for _, week_start in department_weeks
    }
    for department, week_start, estimate in actual:
        area_offers = (
            offers if department is None else offers[offers.department == department]
        )
        window_offers = area_offers[
            area_offers.monday.between(week_start - timedelta(weeks=12), week_start)
        ]
        exact_count = window_offers.company_name.nunique()
        assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)


def test_approx_salary_quantiles_are_within_rank_tolerance(spark, either_dir):
    mentions = run_sql(
        f"""SELECT unnest(skills) AS skill, department, salary_median
            FROM ({statement("cleaning/corrected_offers")})
            WHERE department <> '' AND salary_median IS NOT NULL""",
        either_dir,
    ).to_pandas()
    mentions_with_rollup = pd.concat([mentions, mentions.assign(department="all")])
    salaries_by_group = (
        mentions_with_rollup.groupby(["skill", "department"])
        .salary_median.apply(np.array)
        .to_dict()
    )
    actual = sorted_rows(queries.approx_salary_quantiles(spark, either_dir))

    assert len(actual) == len(salaries_by_group)
    for skill, department, count, *estimates in actual:
        salaries = salaries_by_group[skill, department or "all"]
        assert count == len(salaries)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in salaries
            assert (salaries < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (salaries > estimate).sum() <= (1 - quantile + 0.01) * count + 1
