"""Answer the recurring questions about gold and combine the results into one long-format table."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.series import GOLD
from marketloom.warehouse.questions import answer, make_topic_query_writer
from marketloom.warehouse.sql import WarehouseSqlEngine


@dataclass(frozen=True)
class StandingQuestion:
    """A question with its result's key columns (``item``), value column (``amount``) and row filter (``shown``)."""

    text: str
    item: tuple[str, ...]
    amount: str
    shown: str = "true"


STANDING_QUESTIONS = (
    StandingQuestion(
        "How do DXY and real Fed rate affect gold price?", ("factor",), "slope"
    ),
    StandingQuestion(
        "How does gold behave during geopolitical events vs S&P 500?",
        ("event_id",),
        "excess_over_sp500",
    ),
    StandingQuestion(
        "Which macro factors best predict gold growth > 5% per month?",
        ("factor",),
        "correlation",
    ),
    StandingQuestion(
        "How do gold, oil, silver, and dollar correlate across periods?",
        ("peer", "price_year"),
        "correlation",
        shown="peer != 'gold_price'",
    ),
    StandingQuestion("What is the latest gold price?", ("symbol",), "close_price"),
)


def answer_standing_questions(engine: WarehouseSqlEngine) -> DataFrame:
    """Return the gold rows of each answer as ``question_no``, ``item`` and ``amount``.

    Each question is parsed and its query validated in the same way as an ad hoc question. If the warehouse has no
    data for a question yet, it yields no rows or null amounts so that it does not block the others.
    """
    query_writer = make_topic_query_writer(engine, needs_data=False)

    def build_answer_df(question_no: int, question: StandingQuestion) -> DataFrame:
        answer_df = (
            answer(engine, question.text, query_writer)
            .filter(F.col("symbol") == GOLD)
            .filter(question.shown)
        )
        return answer_df.select(
            F.lit(question_no).alias("question_no"),
            F.concat_ws(":", *question.item).alias("item"),
            F.col(question.amount).cast("double").alias("amount"),
        )

    return reduce(
        DataFrame.unionByName,
        [build_answer_df(*entry) for entry in enumerate(STANDING_QUESTIONS, start=1)],
    )
