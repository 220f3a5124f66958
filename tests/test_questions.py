"""Tests for parsing and answering natural-language questions, and rejecting unsupported ones."""

from datetime import date

import pytest

from marketloom.operators.calendars import DateRange
from marketloom.plans import analyses, serving, read_warehouse_tables
from marketloom.warehouse import questions
from marketloom.warehouse.question_reading import (
    UnanswerableQuestionError,
    parse_question,
)
from marketloom.warehouse.sql import WarehouseSqlEngine
from marketloom.warehouse.standing_questions import STANDING_QUESTIONS
from marketloom.warehouse.topics import TOPICS
from tests.builders import assert_rows, assert_same_rows, day, numbered, round_doubles

STANDARD_JOBS = {
    "best_events": analyses.top_events_by_gain,
    "margins_in_events": analyses.margin_drivers_in_events,
    "returns_against_benchmarks": analyses.event_relative_performance,
    "margin_bands": analyses.margin_bands,
    "signals_before_surges": analyses.signal_hit_rate,
    "factors_before_surges": analyses.macro_factor_ranking,
    "price_sensitivity": analyses.price_sensitivity,
    "yearly_correlations": analyses.asset_correlation_by_period,
    "prices_at_negative_real_rate": analyses.price_at_negative_real_rate,
    "yearly_averages": analyses.yearly_average_prices,
    "growth_in_falling_months": analyses.growth_when_rate_falls,
    "returns_by_regime": analyses.returns_by_macro_regime,
    "latest_price": serving.morning_brief,
    "period_return": serving.asset_period_returns,
}


@pytest.fixture(scope="module")
def access(spark, odd_dir):
    return WarehouseSqlEngine(read_warehouse_tables(spark, odd_dir))


@pytest.mark.parametrize("topic", TOPICS, ids=lambda topic: topic.name)
def test_example_answer_matches_standard_job_filtered_to_gold(
    spark, odd_dir, access, topic
):
    expected = STANDARD_JOBS[topic.name](spark, odd_dir)
    expected = (
        expected if "symbol" in expected.columns else access.tables.named(expected)
    ).filter("symbol = 'GC=F'")
    actual = questions.answer(access, topic.example).drop("event_name")
    assert_same_rows(round_doubles(actual, 4), round_doubles(expected, 4))
    assert not actual.isEmpty()


@pytest.mark.parametrize(
    ("question", "topic", "symbols"),
    [
        ("Do DXY and the real Fed rate affect silver?", "price_sensitivity", ["SI=F"]),
        (
            "How did platinum behave vs the S&P 500 in geopolitical events?",
            "returns_against_benchmarks",
            ["PL=F"],
        ),
        (
            "Which factors best predict growth > 5% per month?",
            "factors_before_surges",
            [],
        ),
        (
            "How do oil, gold and the dollar correlate across periods?",
            "yearly_correlations",
            ["GC=F", "DX-Y.NYB"],
        ),
        (
            "Gold against oil during `market_events` of type 'crisis'",
            "returns_against_benchmarks",
            ["GC=F"],
        ),
        (
            "At what SilverPrice/CostIndex ratio is mining unprofitable?",
            "margin_bands",
            ["SI=F"],
        ),
        ("What is the latest gold price?", "latest_price", ["GC=F"]),
        ("Latest close of si=f and FLAT", "latest_price", ["SI=F", "FLAT"]),
        ("Average silver price by year", "yearly_averages", ["SI=F"]),
        ("Return of every asset, gold too, in 2020", "period_return", []),
    ],
)
def test_parses_topic_and_symbols(access, question, topic, symbols):
    parsed = parse_question(question, access.tables)
    assert (parsed.topic.name, list(parsed.symbols)) == (topic, symbols)


@pytest.mark.parametrize(
    ("question", "days", "places", "event_type"),
    [
        ("Top 2 crises by gain since 2010", DateRange(date(2010, 1, 1)), 2, "crisis"),
        (
            "Show the 3 policy events in which prices rose most",
            DateRange(),
            3,
            "policy",
        ),
        (
            "In which events of 2020 did prices rise most?",
            DateRange(date(2020, 1, 1), date(2020, 12, 31)),
            5,
            None,
        ),
        ("Returns before 2020", DateRange(last=date(2019, 12, 31)), 5, None),
        (
            "Returns from 2020-03 to 2020-06",
            DateRange(date(2020, 3, 1), date(2020, 6, 30)),
            5,
            None,
        ),
        (
            "Change between 2021-03-04 and 2020",
            DateRange(date(2020, 1, 1), date(2021, 3, 4)),
            5,
            None,
        ),
        ("Yearly average starting in 2010", DateRange(date(2010, 1, 1)), 5, None),
        (
            "Which signals came before a surge after 2020-02?",
            DateRange(date(2020, 3, 1)),
            5,
            None,
        ),
    ],
)
def test_parses_date_range_top_n_and_event_type(
    access, question, days, places, event_type
):
    details = parse_question(question, access.tables).details
    assert (details.days, details.places, details.event_type) == (
        days,
        places,
        event_type,
    )


@pytest.mark.parametrize(
    ("question", "reason"),
    [
        ("", "no known analysis"),
        ("Will it rain?", "no known analysis"),
        ("In which crises did gold rise least?", "no known analysis"),
        (
            "What was gold's average price when the real rate was not negative?",
            "no known analysis",
        ),
        ("How does gold affect the dollar?", "no known analysis"),
        ("In which crises did gold not rise most?", "fits: not"),
        ("Average inflation by year", "fits: inflation"),
        ("How did the Fed rate change in 2020?", "fits: fed, rate"),
        ("What did oil return in 2020?", "no daily prices of CL=F"),
        ("What did gold return in 2019 and 2021?", "fits: 2021"),
        ("Which factors predict a 10% surge?", "fits: 10%"),
        ("Show the 3 latest gold prices", "fits: 3"),
        ("What did gold return since 2020-13-45?", "impossible date"),
    ],
)
def test_rejects_unsupported_or_partially_parsed_question(access, question, reason):
    with pytest.raises(UnanswerableQuestionError, match=reason):
        questions.answer(access, question)


@pytest.mark.parametrize("question", [question.text for question in STANDING_QUESTIONS])
def test_parsing_ignores_case_and_surrounding_whitespace(access, question):
    assert parse_question(f"  {question.swapcase()} ", access.tables) == parse_question(
        question, access.tables
    )


def test_llm_retry_prompt_includes_validation_error(access):
    # Stub the LLM with canned responses.
    prompts = []
    responses = iter(
        ["SELECT ticker FROM assets", "```sql\nSELECT max(symbol) FROM assets\n```"]
    )
    writer = questions.make_llm_query_writer(
        access, lambda prompt: prompts.append(prompt) or next(responses)
    )
    assert_rows(
        questions.answer(access, "Which symbol sorts last?", writer), [("lower",)]
    )
    assert "v_gold_dxy_fed(symbol STRING" in prompts[0]
    assert "rejected" in prompts[1] and "ticker" in prompts[1]

    with pytest.raises(UnanswerableQuestionError, match="after 2 attempts"):
        questions.answer(
            access,
            "Tidy up.",
            questions.make_llm_query_writer(access, lambda _: "DROP VIEW assets"),
            attempts=2,
        )
