"""Answer a natural-language question by generating, validating and running a SQL query.

The query writer is pluggable. The default writer needs no model: it selects a standard analysis by keyword and
rejects questions that ask for more than that analysis supports. ``make_llm_query_writer`` delegates to a language
model of the caller's choice. In both cases, a query runs only after it passes validation.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from marketloom.warehouse.question_reading import (
    UnanswerableQuestionError,
    parse_question,
)
from marketloom.warehouse.sql import InvalidQueryError, WarehouseSqlEngine

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Query:
    """SQL text, and the analyses that it reads in addition to the warehouse's tables and views, keyed by view name."""

    text: str
    analyses: Mapping[str, DataFrame] = field(default_factory=dict)


# Takes the question and the validation errors from earlier attempts.
QueryWriter = Callable[[str, Sequence[str]], Query]


def make_topic_query_writer(
    engine: WarehouseSqlEngine, needs_data: bool = True
) -> QueryWriter:
    """Create a writer that queries the standard analysis for the question's topic, assets and date range.

    With ``needs_data``, the writer rejects a question whose source data is missing instead of giving an empty result.
    """

    def write_query(question: str, _validation_errors: Sequence[str]) -> Query:
        parsed = parse_question(question, engine.tables, needs_data)
        topic = parsed.topic
        log.info(
            "Read as %s of %s, with %s",
            topic.name,
            ", ".join(parsed.symbols) or "all assets",
            parsed.details,
        )
        tables = (
            engine.tables.anchored_on(*parsed.symbols)
            if parsed.symbols
            else engine.tables
        )
        analysis = topic.analysis(tables, parsed.details)
        return Query(
            f"SELECT * FROM {topic.name} ORDER BY {topic.order}", {topic.name: analysis}
        )

    return write_query


def make_llm_query_writer(
    engine: WarehouseSqlEngine, complete: Callable[[str], str]
) -> QueryWriter:
    """Create a writer backed by a language model. ``complete`` takes a prompt and returns the model's response."""

    def write_query(question: str, validation_errors: Sequence[str]) -> Query:
        retry_feedback = [
            f"An earlier attempt was rejected: {error}" for error in validation_errors
        ]
        instruction = "Reply with one Spark SQL query or one CALL, and nothing else, that answers this question:"
        response = complete(
            "\n".join(
                [
                    "The warehouse offers:",
                    *engine.describe(),
                    *retry_feedback,
                    instruction,
                    question,
                ]
            )
        )
        return Query(re.sub(r"^```(sql)?|```$", "", response.strip()))

    return write_query


def answer(
    engine: WarehouseSqlEngine,
    question: str,
    writer: QueryWriter | None = None,
    attempts: int = 5,
) -> DataFrame:
    """Return the result of the first valid query generated for ``question``, or raise ``UnanswerableQuestionError``."""
    writer = writer or make_topic_query_writer(engine)
    validation_errors = []
    for _ in range(attempts):
        query = writer(question, validation_errors)
        for view_name, df in query.analyses.items():
            df.createOrReplaceTempView(view_name)
        try:
            result = engine.run(query.text)
        except InvalidQueryError as error:
            validation_errors.append(str(error))
        else:
            log.info("Answering with the query: %s", query.text)
            return result
    raise UnanswerableQuestionError(
        f"No valid query after {attempts} attempts. The last was rejected: {validation_errors[-1]}"
    )
