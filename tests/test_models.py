"""Tests for the models against brute-force references or holdout offers."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from offerscope.cleaning.offers import read_offers
from offerscope.cleaning.rules import CORRECTED_RULES, SKILLS
from offerscope.functions.dates import to_utc_date
from offerscope.functions.places import CAPITAL_REGION_DEPARTMENTS
from offerscope.models import (
    comparables,
    forecast,
    occupations,
    profiles,
    queries,
    roles,
    salary,
)
from offerscope.models.queries import HELD_OUT_FROM
from offerscope.workspace import materialize
from tests.builders import build_cleaned_offers, day, offer, table
from tests.compare import sorted_rows

PROFILE_SCHEMA = (
    "id string, department string, salary_median double, skills array<string>"
)
SECURITY_JOB_TITLE = "Responsable de la sécurité des systèmes d'information"


@pytest.fixture(scope="module")
def offers(spark, data_dir):
    return materialize(read_offers(spark, data_dir, CORRECTED_RULES, keep=["romecode"]))


@pytest.fixture(scope="module")
def bare_offers(spark):
    """Return offers with no usable features or labels."""
    return materialize(
        build_cleaned_offers(spark, [offer(None), offer("a", title="", text="")])
    )


def replace_holdout_values(offers, column, value):
    is_holdout = (to_utc_date("date_creation") >= HELD_OUT_FROM) & col(
        column
    ).isNotNull()
    return offers.withColumn(column, when(is_holdout, value).otherwise(col(column)))


def generate_profiles(count, vocabulary, sizes):
    """Generate offers with random skills. Every second offer has a salary."""
    rng = random.Random(count)
    return [
        (
            str(n),
            rng.choice(["75"] * 8 + ["69", ""]),
            30_000.0 + n if n % 2 else None,
            rng.sample(vocabulary, rng.choice(sizes)),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("vocabulary", "sizes"),
    [
        (SKILLS, range(6)),
        (SKILLS, range(13, 20)),
        ([f"tool{n}" for n in range(100)], range(1, 30)),
    ],
    ids=["narrow", "wide", "a hundred skills"],
)
def test_comparable_offers_approximate_exact_top_k(
    spark, either_size, vocabulary, sizes
):
    rows = generate_profiles(1200, vocabulary, sizes)
    matches_by_id = defaultdict(list)
    matches = comparables.find_best_matches(
        table(spark, PROFILE_SCHEMA, [*rows, (None, "75", None, ["sql"])])
    )
    for offer_id, *match in sorted_rows(matches):
        matches_by_id[offer_id].append(match)

    actual_score = optimal_score = 0
    for offer_id, department, pay, skills in rows:
        expected = {
            match_id: (
                len(set(skills) & set(match_skills)) / len({*skills, *match_skills}),
                match_pay,
            )
            for match_id, match_department, match_pay, match_skills in rows
            if not pay
            and match_pay
            and match_department == department != ""
            and set(skills) & set(match_skills)
        }
        actual = matches_by_id.pop(offer_id, [])
        similarities = [similarity for _, _, similarity, _ in actual]
        assert [rank for rank, *_ in actual] == list(
            range(1, min(5, len(expected)) + 1)
        )
        assert len({match_id for _, match_id, *_ in actual}) == len(actual)
        assert all(
            expected[match_id] == tuple(values) for _, match_id, *values in actual
        )
        assert similarities == sorted(similarities, reverse=True)
        actual_score += sum(similarities)
        optimal_score += sum(
            similarity for similarity, _ in sorted(expected.values())[-5:]
        )
    assert not matches_by_id
    assert actual_score >= 0.9 * optimal_score


@pytest.mark.parametrize("sizes", [range(1, 9), range(13, 20)], ids=["narrow", "wide"])
def test_comparable_offers_match_exact_top_k_across_blocks(
    spark, either_size, monkeypatch, sizes
):
    monkeypatch.setattr(comparables, "BLOCK_ROWS", 150, raising=False)
    rows = generate_profiles(1200, SKILLS, sizes)
    rows += [("unpaid alone", "01", None, ["sql"]), ("paid alone", "02", 1.0, ["sql"])]
    expected = set()
    for offer_id, department, pay, skills in rows:
        ranked = sorted(
            (
                -len(set(skills) & set(match_skills)) / len({*skills, *match_skills}),
                match_id,
                match_pay,
            )
            for match_id, match_department, match_pay, match_skills in rows
            if not pay
            and match_pay
            and match_department == department != ""
            and set(skills) & set(match_skills)
        )
        for rank, (neg_similarity, match_id, match_pay) in enumerate(ranked[:5], 1):
            expected.add((offer_id, rank, match_id, -neg_similarity, match_pay))
    matches = comparables.find_best_matches(table(spark, PROFILE_SCHEMA, rows))
    assert sorted(map(tuple, matches.collect())) == sorted(expected)


def test_candidate_count_scales_near_linearly_for_wide_profiles(spark):
    def count_candidates(num_offers):
        offers = table(
            spark, PROFILE_SCHEMA, generate_profiles(num_offers, SKILLS, range(13, 20))
        )
        query_profiles = offers.where("salary_median IS NULL").select(
            "department", "skills"
        )
        return comparables.candidates(query_profiles, offers.dropna(), k=5).count()

    assert count_candidates(8000) < 2.7 * count_candidates(4000)


def test_classifier_learns_thousands_of_distinct_codes(spark):
    rows = [offer(str(n), title=f"a{n} b{n}", romecode=f"Z{n}") for n in range(2100)]
    result, _ = occupations.classify(
        materialize(build_cleaned_offers(spark, rows)), HELD_OUT_FROM
    )
    assert result.where("predicted_code = romecode").count() == 2100


def test_salary_imputation_uses_rare_token_in_large_vocabulary(spark):
    rng = random.Random(3)
    common_tokens = [f"mot{n}" for n in range(2000)]
    rows = [
        offer(key, title=" ".join(rng.sample(common_tokens, 20)), pay=40_000)
        for key in common_tokens
    ]
    rows += [offer(f"rare{n}", title="Zymologue", pay=90_000) for n in range(8)]
    offers = materialize(
        build_cleaned_offers(spark, [*rows, offer("asked", title="Zymologue")])
    )
    estimates, _ = salary.impute(offers, HELD_OUT_FROM)
    assert estimates.where("id = 'asked'").first().predicted_salary > 75_000


def test_salary_imputation_beats_median_baseline_without_leakage(offers):
    result, evaluation = salary.impute(offers, HELD_OUT_FROM)
    pdf = result.toPandas()
    train, test = (pdf[pdf.split == name] for name in ("train", "test"))
    error = (test.salary_median - test.predicted_salary).abs().median()
    baseline = (test.salary_median - train.salary_median.median()).abs().median()

    assert len(pdf) == offers.count()
    assert pdf.predicted_salary.between(15_000, 300_000).all()
    assert error <= 0.85 * baseline
    assert evaluation == pytest.approx((len(test), error, baseline), rel=0.05)

    perturbed, _ = salary.impute(
        replace_holdout_values(offers, "salary_median", 2e5), HELD_OUT_FROM
    )
    assert sorted_rows(perturbed.drop("salary_median")) == sorted_rows(
        result.drop("salary_median")
    )


def test_salary_drivers_match_reference_ridge_fit(spark, either_dir):
    labeled = (
        read_offers(spark, either_dir, CORRECTED_RULES)
        .dropna(subset="salary_median")
        .toPandas()
    )
    features = {
        "intercept": np.ones(len(labeled)),
        "remote": labeled.is_remote,
        "idf": labeled.department.isin(CAPITAL_REGION_DEPARTMENTS),
        **{
            f"contract:{code}": labeled.contract_type == code
            for code in ("CDD", "MIS", "LIB")
        },
        **{f"experience:{code}": labeled.experience_required == code for code in "ES"},
        **{
            f"skill:{term}": [term in skills for skills in labeled.skills]
            for term in SKILLS
        },
    }
    design = np.array(list(features.values()), dtype=float).T
    penalty_rows = np.eye(len(features))[1:]
    targets = np.concatenate(
        [np.log(labeled.salary_median), np.zeros(len(penalty_rows))]
    )
    coefficients = np.linalg.lstsq(np.vstack([design, penalty_rows]), targets)[0]

    expected = sorted(zip(features, design.sum(axis=0), np.exp(coefficients)))
    assert sorted_rows(queries.salary_drivers(spark, either_dir)) == [
        (name, count, pytest.approx(factor, rel=1e-9))
        for name, count, factor in expected
    ]


def test_occupation_classifier_beats_majority_baseline_without_leakage(offers):
    result, evaluation = occupations.classify(offers, HELD_OUT_FROM)
    pdf = result.toPandas()
    train, test = (pdf[pdf.split == name] for name in ("train", "test"))
    error = (test.romecode != test.predicted_code).mean()
    baseline = (test.romecode != train.romecode.mode()[0]).mean()

    assert len(pdf) == offers.count()
    assert set(pdf.predicted_code) <= set(train.romecode)
    assert error <= baseline / 4
    assert evaluation == pytest.approx((len(test), error, baseline))

    perturbed, _ = occupations.classify(
        replace_holdout_values(offers, "romecode", "X"), HELD_OUT_FROM
    )
    prediction_cols = ["id", "predicted_code"]
    assert sorted_rows(perturbed.select(prediction_cols)) == sorted_rows(
        result.select(prediction_cols)
    )


def test_skill_clusters_are_compact_and_stable(spark, either_dir):
    offers = read_offers(spark, either_dir, CORRECTED_RULES)
    pdf = queries.cluster_skill_profiles(spark, either_dir).toPandas()
    vectors = pdf.skills.str.get_dummies(",")
    centroids = vectors.groupby(pdf.cluster_no).mean()
    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert len(pdf) == offers.where("skills_count > 0").count()
    assert list(centroids.index) == list(range(8))
    assert pdf.groupby("skills").cluster_no.nunique().max() == 1
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[pdf.index, pdf.cluster_no]
    )
    assert (pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        pdf.distance.sum() <= 0.8 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_profiles_than_clusters(spark):
    offers = table(
        spark, "id string, skills array<string>", [("a", ["sql"]), (None, ["sql"])]
    )
    assert sorted_rows(profiles.cluster(offers)) == [
        ("a", "sql", 0, 0),
        (None, "sql", 0, 0),
    ]


def test_forecast_is_competitive_with_recent_mean_without_leakage(offers):
    pdf = forecast.skill_demand(offers, HELD_OUT_FROM).toPandas()
    pdf = pdf.set_index(["skill", "week_start"])
    created_date = to_utc_date("date_creation")
    mentions = offers.select(
        created_date.alias("day"), explode("skills").alias("skill")
    ).toPandas()
    mentions = mentions.dropna()

    def count_mentions(skill, start, weeks):
        days = mentions.day[mentions.skill == skill]
        return days.between(
            start, start + timedelta(weeks=weeks), inclusive="left"
        ).sum()

    baseline_start = HELD_OUT_FROM - timedelta(weeks=8)
    baseline = [count_mentions(skill, baseline_start, 8) / 8 for skill, _ in pdf.index]
    assert len(pdf) == 8 * mentions.skill[mentions.day < HELD_OUT_FROM].nunique()
    assert list(pdf.actual) == [
        count_mentions(skill, week_start, 1) for skill, week_start in pdf.index
    ]
    assert (pdf.forecast >= 0).all()
    assert (pdf.actual - pdf.forecast).abs().sum() <= 1.1 * (
        pdf.actual - baseline
    ).abs().sum()

    train_only = forecast.skill_demand(
        offers.where(created_date < HELD_OUT_FROM), HELD_OUT_FROM
    ).toPandas()
    train_only = train_only.set_index(["skill", "week_start"]).loc[pdf.index]
    assert list(train_only.forecast) == pytest.approx(list(pdf.forecast))


def test_roles_merge_title_variants_but_not_specialties(spark):
    titles = {
        "Data Analyst (H/F)": (9, "Data Analyst"),
        "DATA ANALYST - f/h": (1, "Data Analyst"),
        "Data Analyst Senior (H/F)": (2, "Data Analyst"),
        'Alternance - Data Analyst SQL, équipe "Lune"': (1, "Data Analyst"),
        "Consultant": (5, "Consultant"),
        "Consultant BI H/F": (4, "Consultant BI"),
        "Consultant BI Junior": (1, "Consultant BI"),
        "Ingénieur données": (3, "Ingénieur données"),
        "ingenieur donnees Spark": (1, "Ingénieur données"),
        SECURITY_JOB_TITLE: (3, SECURITY_JOB_TITLE),
        f"{SECURITY_JOB_TITLE} adjoint": (1, SECURITY_JOB_TITLE),
        "Responsable de la paie": (1, "Autre"),
        "Boulanger": (1, "Autre"),
        "": (2, "Autre"),
        None: (2, "Autre"),
    }
    codes = {
        "Data Analyst": "Z1",
        "Ingénieur données": "Z1",
        "Consultant BI": "Z2",
        "Autre": "Z2",
    }
    rows = [
        offer(f"{title}{n}", title=title, pay=40_000, romecode=codes.get(role, f"Z{n}"))
        for title, (count, role) in titles.items()
        for n in range(count)
    ]
    result = roles.discover(build_cleaned_offers(spark, rows))
    by_title = {row.title: row for row in result.collect()}
    assert {
        title: (row.nb_offres, row.role_name) for title, row in by_title.items()
    } == titles
    analyst = by_title["DATA ANALYST - f/h"]
    assert (analyst.role_offers, analyst.role_median_salary) == (13, 40_000)
    assert not analyst.low_sample
    assert {row.role_name: row.role_family for row in by_title.values()} == {
        "Data Analyst": "Data Analyst",
        "Ingénieur données": "Data Analyst",
        "Consultant": "Consultant",
        "Consultant BI": "Consultant BI",
        SECURITY_JOB_TITLE: SECURITY_JOB_TITLE,
        "Autre": "Autre",
    }


def test_rare_role_is_preserved_in_large_dataset(spark):
    seed_df = build_cleaned_offers(
        spark, [offer("a", title="Actuaire"), offer("b", title="Data Analyst")]
    )
    copies = when(col("title") == "Actuaire", 30).otherwise(160_000)
    large_df = materialize(seed_df).withColumn("id", explode(sequence(lit(1), copies)))
    result = {
        row.title: (row.role_name, row.role_offers)
        for row in roles.discover(large_df).collect()
    }
    assert result == {
        "Actuaire": ("Actuaire", 30),
        "Data Analyst": ("Data Analyst", 160_000),
    }


def test_models_learn_synthetic_pattern_despite_label_noise(spark):
    jobs = [("Architecte", "Z1", 70_000), ("Testeur", "Z2", 35_000)]
    rows = [
        offer(f"{title}{n}", title=title, romecode=code, pay=pay, created=7 * n)
        for title, code, pay in jobs
        for n in range(50)
    ]
    rows += [
        offer("wrong", title="Testeur", romecode="Z1", pay=290_000),
        offer(None, title="ARCHITECTE 🚀", romecode=""),
    ]
    offers = materialize(build_cleaned_offers(spark, rows))

    estimates, salary_metrics = salary.impute(offers, HELD_OUT_FROM)
    assert salary_metrics.test_offers == 22
    assert salary_metrics.error < 2_500
    assert estimates.where("id IS NULL").first().predicted_salary == pytest.approx(
        70_000, rel=0.05
    )

    codes, occupation_metrics = occupations.classify(offers, HELD_OUT_FROM)
    assert occupation_metrics == (22, 0, 0.5)
    assert sorted_rows(codes.where("id IS NULL")) == [(None, "missing", "", "Z1")]


def test_constant_demand_yields_constant_forecast(spark):
    rows = [
        offer(f"{week}-{n}", text=text, created=7 * week + n)
        for week in range(12)
        for n, text in enumerate(["sql", "sql git", None])
    ]
    rows += [offer("undated", text="aws"), offer(None, text="dbt", created=75)]
    result = forecast.skill_demand(
        build_cleaned_offers(spark, rows), day(70).date(), horizon=3
    )
    assert sorted_rows(result) == [
        (skill, day(7 * week).date(), count if week < 12 else 0, pytest.approx(count))
        for skill, count in (("git", 1), ("sql", 2))
        for week in (10, 11, 12)
    ]


@pytest.mark.parametrize(
    ("query", "key", "answer"),
    [
        (queries.comparable_offers, ["id", "match_rank"], "match_salary"),
        (queries.impute_salaries, ["id"], "predicted_salary"),
        (queries.classify_occupations, ["id"], "predicted_code"),
        (queries.forecast_skill_demand, ["skill", "week_start"], "forecast"),
        (queries.discover_roles, ["title"], "role_name"),
    ],
)
def test_edge_cases_yield_one_non_null_result_per_key(
    spark, awkward_dir, query, key, answer
):
    pdf = query(spark, awkward_dir).toPandas()
    assert len(pdf) > 0
    assert not pdf.duplicated(key).any()
    assert pdf[answer].notna().all()


def test_models_handle_empty_training_set(bare_offers):
    estimates, evaluation = salary.impute(bare_offers, HELD_OUT_FROM)
    assert evaluation == (0, None, None)
    assert estimates.where("predicted_salary BETWEEN 15000 AND 300000").count() == 2
    assert occupations.classify(bare_offers, HELD_OUT_FROM)[0].count() == 2
    assert {row[1:] for row in sorted_rows(salary.fit_salary_drivers(bare_offers))} == {
        (0, 1.0)
    }
    assert profiles.cluster(bare_offers).isEmpty()
    assert forecast.skill_demand(bare_offers, HELD_OUT_FROM).isEmpty()


def test_models_handle_single_training_example(spark):
    offers = materialize(
        build_cleaned_offers(spark, [offer("a", pay=40_000, romecode="Z1"), offer("b")])
    )
    estimates, _ = salary.impute(offers, HELD_OUT_FROM)
    assert sorted_rows(estimates) == [
        ("a", "train", 40_000, 40_000),
        ("b", "missing", None, 40_000),
    ]
    codes, _ = occupations.classify(offers, HELD_OUT_FROM)
    assert sorted_rows(codes) == [
        ("a", "train", "Z1", "Z1"),
        ("b", "missing", None, "Z1"),
    ]
