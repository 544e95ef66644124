"""Test the models for held-out quality, label leakage from a row's own fold and reproducibility."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from countyloom.plans.county.sql import CURRENT_PROGRAMS
from countyloom.plans.county.terms import TECHNOLOGIES, program_terms_extraction
from countyloom.plans.models.budgets import budget_estimate_model
from countyloom.plans.models.places import place_closure_model, place_type_model
from countyloom.plans.models.relevance import hit_relevance_model
from countyloom.plans.models.territories import place_territories
from countyloom.plans.models.themes import county_theme_mix, program_themes
from tests.made_up import START, call, found, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    collect_rows,
)


def fold_sql(key):
    code_points = f"list_transform(string_split({key}, ''), lambda one: greatest(unicode(one), 0))"
    return f"(list_sum({code_points}) % 5)::INT AS fold"


def area_under_roc(scored_df):
    labelled = scored_df.where("label IS NOT NULL").toPandas()
    positive_ranks = labelled.score.rank()[labelled.label == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    )


def load_saved_model(store):
    (folder,) = store.folders("model").values()
    return PipelineModel.load(folder)


def programs(folder, records):
    month = date(2025, 6, 1)
    rows = (
        {"row_no": n, "export_month": month, "code": f"P{n}"} | r
        for n, r in enumerate(records)
    )
    counties = [{"row_no": 1, "state_id": "1", "fips": "1001"}]
    return write_tables(folder, programs=rows, county_lookup=counties)


def make_proper_name(number):
    return "Q" + "".join("aeioubdgkl"[int(digit)] for digit in str(number))


@pytest.mark.parametrize("size", [1_000, 20_000])
def test_predicts_rare_place_type_despite_class_imbalance(spark, tmp_path, size):
    place_types = ["notary"] * 15 + ["bank"] * size
    calls = (
        found(
            n,
            f"p{n}",
            name=f"{make_proper_name(n % 40)} {place_type} office",
            types=[place_type],
        )
        for n, place_type in enumerate(place_types)
    )
    predictions_df = place_type_model(
        spark, write_tables(tmp_path, details_calls=calls)
    )
    assert predictions_df.where("label = predicted_type").count() == len(place_types)


@pytest.mark.parametrize("size", [1_000, 10_000])
def test_estimates_budgets_for_underrepresented_state(spark, tmp_path, size):
    minority = {"state_id": "2", "budget": "1e6"}
    majority = {"state_id": "1", "budget": "1e4"}
    records = [minority] * 40 + [majority] * size
    estimates_df = budget_estimate_model(spark, programs(tmp_path, records))
    assert (
        estimates_df.where("known_budget = 1e6 AND estimated_budget > 7e5").count()
        == 40
    )


def test_budget_estimates(spark, data_dir, sample_dir):
    estimates_df = budget_estimate_model(spark, data_dir)
    expected_sql = f"""SELECT code, if(budget > 0, budget, NULL) AS known_budget, {fold_sql("code")}
        {CURRENT_PROGRAMS}"""
    positive_df = estimates_df.where("estimated_budget BETWEEN 1e-300 AND 1e305").drop(
        "estimated_budget"
    )
    assert_matches_sql(positive_df, data_dir, expected_sql)
    normalized_rmse = "sqrt(avg(pow(ln(estimated_budget / known_budget), 2))) / stddev_pop(ln(known_budget))"
    assert (
        data_dir != sample_dir
        or estimates_df.selectExpr(normalized_rmse).first()[0] <= 0.75
    )


@pytest.mark.parametrize("model", [place_closure_model, place_type_model])
def test_place_models_have_no_label_leakage(spark, tmp_path, model):
    def predict_first_fold(run_name, overrides):
        rng, calls = random.Random(1), []
        for n in range(150):
            place_id = f"p{n}"
            place_type = rng.choice(["cafe", "bank"])
            status = "OPERATIONAL" if rng.random() < n / 150 else "CLOSED_PERMANENTLY"
            result = {
                "name": place_type,
                "types": [place_type],
                "business_status": status,
                "rating": n / 30,
            }
            if sum(map(ord, place_id)) % 5 == 0:
                result |= overrides
            calls.append(found(n, place_id, **result))
        input_dir = write_tables(tmp_path / run_name, details_calls=calls)
        return collect_rows(model(spark, input_dir).where("fold = 0").drop("label"))

    new_label = (
        {"types": ["zoo"]}
        if model is place_type_model
        else {"business_status": "OPERATIONAL"}
    )
    assert sorted(predict_first_fold("before", {})) == sorted(
        predict_first_fold("after", new_label)
    )


def test_budget_model_has_no_label_leakage(spark, tmp_path):
    def predict_first_fold(run_name, factor):
        records = []
        for n in range(150):
            budget = (n % 3 + 1) * (factor if sum(map(ord, f"P{n}")) % 5 == 0 else 1)
            records.append({"state_id": str(n % 3), "budget": str(budget)})
        estimates_df = budget_estimate_model(
            spark, programs(tmp_path / run_name, records)
        )
        return sorted(
            collect_rows(
                estimates_df.where("fold = 0").select("code", "estimated_budget")
            )
        )

    assert predict_first_fold("before", 1) == predict_first_fold("after", 1_000)


def test_relevance_model_has_no_label_leakage(spark, tmp_path):
    def predict_first_fold(run_name, flip_labels):
        response = {"status": "OK", "results": [{"place_id": "a"}, {"place_id": "b"}]}
        input_dir = write_tables(
            tmp_path / run_name,
            place_queries=(
                {"query_id": n, "runner_id": 1, "submitted_at": START}
                for n in range(50)
            ),
            search_calls=(call(n, response, query_id=n) for n in range(50)),
            match_reviews=(
                {"review_id": 2 * n + rank, "query_id": n, "place_id": "ab"[rank]}
                | {"relevant": rank if flip_labels and n % 5 == 0 else 1 - rank}
                for n in range(50)
                for rank in (0, 1)
            ),
        )
        return sorted(
            collect_rows(
                hit_relevance_model(spark, input_dir).where("fold = 0").drop("label")
            )
        )

    assert predict_first_fold("before", False) == predict_first_fold("after", True)


@pytest.mark.parametrize(
    "model",
    [hit_relevance_model, place_closure_model, place_type_model, budget_estimate_model],
)
def test_predictions_are_deterministic(spark, tiny_dir, model):
    assert set(collect_rows(model(spark, tiny_dir))) == set(
        collect_rows(model(spark, tiny_dir))
    )


def test_models_handle_single_labelled_row(spark, tmp_path):
    calls = [found(1, "a", name="Tor", types=["cafe"], business_status="OPERATIONAL")]
    input_dir = write_tables(
        tmp_path / "places", details_calls=[*calls, found(2, "b", name="")]
    )
    assert_same_rows(
        place_closure_model(spark, input_dir), [("a", 0, 2, 0.5), ("b", None, 3, 0.0)]
    )
    assert_same_rows(
        place_type_model(spark, input_dir),
        [("a", "cafe", 2, None), ("b", None, 3, "cafe")],
    )
    estimates_df = budget_estimate_model(
        spark, programs(tmp_path / "programs", [{"budget": "1"}, {}])
    )
    assert_same_rows(estimates_df, [("P0", 1.0, 3, None), ("P1", None, 4, 1.0)])


def test_themes_cluster_programs_by_technology(spark, sample_dir):
    themes_df = program_themes(spark, sample_dir)
    assert_matches_sql(
        themes_df.select("code"), sample_dir, f"SELECT code {CURRENT_PROGRAMS}"
    )
    counts_by_theme = defaultdict(Counter)
    for name, theme_id in collect_rows(themes_df.select("name", "theme_id")):
        counts_by_theme[theme_id].update(
            word for word in TECHNOLOGIES if word in name.lower()
        )
    dominant_count = sum(
        max(counts.values(), default=0) for counts in counts_by_theme.values()
    )
    assert (
        dominant_count / sum(counts.total() for counts in counts_by_theme.values())
        >= 0.9
    )


def test_themes_use_summaries_when_names_are_uninformative(spark, tmp_path):
    summaries = ["Pays for solar panels on roofs.", "Lends money for wind turbines."]
    records = (
        {"name": make_proper_name(n), "summary": summaries[n % 2]} for n in range(100)
    )
    assignments = collect_rows(
        program_themes(spark, programs(tmp_path, records)).select("code", "theme_id")
    )
    pairs = {(int(code[1:]) % 2, theme_id) for code, theme_id in assignments}
    assert sorted(theme_id for _, theme_id in pairs) == [1, 2] and len(dict(pairs)) == 2


def test_topic_in_two_percent_of_programs_gets_own_theme(spark, sample_dir, tmp_path):
    columns = ("name", "summary")
    common_records = [
        {column: r[column] for column in columns}
        for r in read_input_rows(sample_dir, "programs")[:980]
    ]
    rare_records = [
        {
            "name": f"{make_proper_name(n)} Farm Tidal Grant",
            "summary": "Funds for tidal work.",
        }
        for n in range(20)
    ]
    themes_df = program_themes(spark, programs(tmp_path, common_records + rare_records))
    tidal_df = themes_df.where("theme LIKE 'tidal%'").select("name")
    assert_same_rows(tidal_df, [(record["name"],) for record in rare_records])


def test_county_theme_mix(spark, tmp_path):
    names = ["Solar Rebate"] * 5 + ["Wind Loan"] * 4 + [None]
    input_dir = programs(
        tmp_path, ({"name": name, "state_id": "1", "budget": "10"} for name in names)
    )
    mix_df = county_theme_mix(spark, input_dir).select(
        "fips", "theme", "programs", "budget_total", "share"
    )
    expected = [
        ("rebate solar", 5, 50.0, 0.5),
        ("loan wind", 4, 40.0, 0.4),
        ("unclassified", 1, 10.0, 0.1),
    ]
    assert_same_rows(mix_df, [("01001", *row) for row in expected])


def test_program_terms(spark, tmp_path):
    summary = """<p>We pay farms 30% of eligible project costs, up to $1.5 million.</p>
        <p>Wind systems under 1.5&nbsp;MW may apply every 2 years.<br/>Leased units don’t qualify.
        Answers come within 6 weeks. Sellers must draw 20 percent of supply from solar.</p>"""
    records = [
        {
            "name": "Tor School Grant",
            "summary": summary,
            "budget": "up to $230,000 per year",
        },
        {"summary": "load < limit, windows", "budget": "No cap"},
    ]
    full_row, sparse_row = (
        program_terms_extraction(spark, programs(tmp_path, records))
        .sort("row_no")
        .collect()
    )
    assert full_row.incentives == ["grant"]
    assert (full_row.sectors, full_row.technologies) == (
        ["farm", "school"],
        ["solar", "wind"],
    )
    assert full_row.exclusions == ["leased units don’t qualify."]
    assert full_row.requirements == [
        "sellers must draw 20 percent of supply from solar."
    ]
    assert full_row[8:18] == (
        30,
        20,
        1_500,
        24,
        42,
        1_500_000,
        230_000,
        True,
        True,
        False,
    )
    assert sparse_row[3:18] == (*[[]] * 5, *[None] * 7, False, False, True)
    assert full_row[18:] == sparse_row[18:] == ([], None, None, None, None)


def test_extracts_terms_from_common_phrasings(spark, tmp_path):
    budgets = {
        "$2.5M": 2.5e6,
        "$500K per year": 5e5,
        "4.1 Million": 4.1e6,
        "$1 bn": 1e9,
    }
    budgets |= dict.fromkeys(["$5q", "$12,34", "$0.10/kWh", "FY 2025"])
    summaries = {
        "Grants of up to $50k per project.": {"max_award": 50_000, "rate": None},
        "up to $0.50 per watt": {"max_award": None, "rate": 0.5, "rate_unit": "W"},
        "Up to $1k/kW, capped at $9,000.": {
            "max_award": 9_000,
            "rate": 1_000,
            "rate_unit": "kW",
        },
        "Residential customers are not eligible": {
            "sectors": [],
            "excluded_sectors": ["residential"],
        },
        "Farms qualify, but schools are excluded. Non-residential only.": {
            "sectors": ["farm"]
        },
        "3% interest for a term of 10 years (solar/wind). Pays $0.08/kWh": {
            "interest_percent": 3,
            "term_months": 120,
            "technologies": ["solar", "wind"],
            "rate": 0.08,
            "rate_unit": "kWh",
        },
        "A 15-year loan at an interest rate of 2.5 percent, and 4 cents per kilowatt-hour.": {
            "interest_percent": 2.5,
            "term_months": 180,
            "rate": 0.04,
            "rate_unit": "kWh",
        },
        "To be repaid within 18 months.": {"term_months": 18, "decision_days": None},
    }
    records = [
        *({"budget": text} for text in budgets),
        *({"summary": text} for text in summaries),
    ]
    expected = [
        *({"budget_amount": amount} for amount in budgets.values()),
        *summaries.values(),
    ]
    rows = (
        program_terms_extraction(spark, programs(tmp_path, records))
        .sort("row_no")
        .collect()
    )
    assert [
        {name: row[name] for name in terms} for row, terms in zip(rows, expected)
    ] == expected
