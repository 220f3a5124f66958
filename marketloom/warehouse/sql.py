"""Validate and execute user-supplied SQL against the warehouse's tables, views and routines."""

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from marketloom.series import GOLD
from marketloom.sources.published import STORED_YEAR
from marketloom.warehouse import routines
from marketloom.warehouse.storage import TABLES
from marketloom.warehouse.tables import WarehouseTables
from marketloom.warehouse.views import VIEWS

CALL_PATTERN = re.compile(
    r"\s*CALL\s+(?P<name>\w+)\s*\((?P<arguments>.*)\)[\s;]*", re.IGNORECASE | re.DOTALL
)

# Column aliases and sort order applied to views and routines in gold-only mode.
GOLD_COLUMN_ALIASES = {
    "close_price": "gold_price",
    "return_1m": "gold_return_1m",
    "up5pct_signal": "gold_up5pct_signal",
    "mining_margin": "gold_mining_margin",
    "price_start": "gold_price_start",
    "price_end": "gold_price_end",
    "avg_price": "avg_gold_price",
    "min_price": "min_gold_price",
    "max_price": "max_gold_price",
}
GOLD_SORT_COLUMNS = {
    "v_gold_dxy_fed": ["price_date"],
    "v_gold_during_events": ["event_name", "price_date"],
    "v_macro_predictors": ["indicator_date"],
    "v_asset_correlation": ["price_date"],
    "v_energy_mining_crisis": ["record_date"],
    "sp_gold_return_period": ["period_start"],
    "sp_macro_regime_analysis": ["regime"],
    "sp_mining_margin_history": ["record_date"],
}


class InvalidQueryError(ValueError):
    """Raised when the SQL is not a valid warehouse query. The message gives the reason."""


class WarehouseSqlEngine:
    """SQL interface to the warehouse's six tables, five views and three routines.

    Views and routines cover all assets, identified by ``symbol``. With ``gold_only`` they are filtered to gold, use
    gold-specific column aliases (e.g. ``SELECT gold_price FROM v_gold_dxy_fed``) and read the stored mining margins.
    """

    def __init__(self, tables: WarehouseTables, gold_only: bool = False):
        self.tables = (
            replace(tables.anchored_on(GOLD), stored_margins=True)
            if gold_only
            else tables
        )
        self._gold_only = gold_only
        self._named = {name: tables[name].drop(STORED_YEAR) for name in TABLES}
        self._named |= {
            name: self._presented(name, view(self.tables))
            for name, view in VIEWS.items()
        }

    def expose(self) -> None:
        """Register the tables and views as temporary views, replacing any existing ones."""
        for name, df in self._named.items():
            df.createOrReplaceTempView(name)

    def describe(self) -> list[str]:
        """Return one line per table, view and routine, listing its schema or parameters."""
        relations = [f"{name}({df.schema.toDDL()})" for name, df in self._named.items()]
        return relations + [
            f"CALL {name}({', '.join(routine.parameters)})"
            for name, routine in routines.ROUTINES.items()
        ]

    def run(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Execute a query or ``CALL routine(...)``. Values for ``:name`` parameters are bound, never interpolated.

        Raises ``InvalidQueryError`` for a syntax error, unresolved name, missing parameter or any other statement type.
        This is not a sandbox: a query can read anything the session can.
        """
        self.expose()
        call_match = CALL_PATTERN.fullmatch(query)
        if call_match is None:
            return self._checked(query, parameters)
        name = call_match["name"].lower()
        arguments_sql = call_match["arguments"]
        arguments = self._checked(
            f"SELECT struct({arguments_sql})", parameters
        ).first()[0]
        try:
            return self._presented(
                name, routines.call_routine(self.tables, name, *arguments)
            )
        except routines.RoutineError as error:
            raise InvalidQueryError(str(error)) from None

    def _checked(
        self, query: str, parameters: Mapping[str, object] | None
    ) -> DataFrame:
        """Validate the SQL and return its result.

        Spark executes commands such as DROP eagerly. DESCRIBE QUERY accepts only queries and does not execute them.
        """
        spark = self.tables.spark
        bind_params = dict(parameters or {})
        try:
            spark.sql(f"DESCRIBE QUERY {query}", args=bind_params)
        except AnalysisException as error:
            raise InvalidQueryError(error.getMessage()) from None
        return spark.sql(query, args=bind_params)

    def _presented(self, name: str, df: DataFrame) -> DataFrame:
        if not self._gold_only:
            return df
        output_columns = [
            column
            for column in df.columns
            if column not in ("symbol", "event_id", "price_date")
        ]
        if "price_date" in df.columns:
            output_columns.insert(output_columns.index("close_price"), "price_date")
        return (
            df.select(output_columns)
            .withColumnsRenamed(GOLD_COLUMN_ALIASES)
            .orderBy(GOLD_SORT_COLUMNS[name])
        )
