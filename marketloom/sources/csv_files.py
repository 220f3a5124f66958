"""Read and write CSV files with headers, matching columns by name.

By default, Spark applies a declared CSV schema by position and uses one file's header for the whole folder.
Either behaviour can silently load values into the wrong column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom import schemas
from marketloom.functions.parsing import parse_iso_date
from marketloom.operators.skew import broadcast_if_small
from marketloom.series import PANEL_COLUMNS
from marketloom.sources.files import claim_output_path

# RFC 4180 quoting, with every field kept exactly as written.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    # Quoted fields may span lines. This makes files non-splittable, so output files are kept small.
    "multiLine": True,
    "maxRecordsPerFile": 250_000,
}
DESK_ID_PATTERN = r".*desk_id=(-?[0-9]+)"
CSV_FIELD_PATTERN = r'( *+(?:"[^"]*+")*+[^,]*+),'


def save_csv(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite ``<folder>/<table>`` with ``rows`` as CSV with a header, and read it back."""
    path = claim_output_path(rows.sparkSession, f"{folder}/{table}")
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files whose header lists the columns of ``schema`` in order. Any other header is an error."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that share one header, matching columns by case-insensitive name. Missing columns are null."""
    return schemas.conform_to_schema(
        spark.read.options(**CSV_OPTIONS).csv(path), schema
    )


class PanelFiles:
    """Reader for a folder of raw panel CSV files that resolves columns from each file's own header.

    Each file holds one desk, identified by ``desk_id=<n>`` in its path and defaulting to 0. Column names are
    case-insensitive and may appear in any order. The date column is named ``Date`` or ``panel_date``. Quoted
    fields may contain commas but not line breaks.

    The first pass finds each file's column positions, and the second extracts the fields at those positions. This
    takes two scans regardless of the number of files and layouts, and large files remain splittable.
    """

    def __init__(self, spark: SparkSession, path: str):
        cells = _split_csv_line(F.col("value")).alias("cells")
        self._lines = spark.read.text(path, recursiveFileLookup=True).select(
            "value", cells, "_metadata.*"
        )
        self._layouts = broadcast_if_small(_layouts(self._lines))

    def rows(self) -> DataFrame:
        """Return typed rows with all core columns. Missing columns and empty or malformed cells are null."""
        parsed_columns = {
            name: _parse_panel_column(name) for name in ("panel_date", *PANEL_COLUMNS)
        }
        return self._texts().withColumns(parsed_columns).drop("file_path")

    def bad_cells(self) -> DataFrame:
        """Return the ``file_path``, ``column_name`` and ``text`` of each non-empty cell that fails to parse."""
        names = ["panel_date", *PANEL_COLUMNS]
        malformed = self._texts().withColumns(
            {
                name: F.when(F.isnull(_parse_panel_column(name)), F.col(name))
                for name in names
            }
        )
        return malformed.unpivot("file_path", names, "column_name", "text").dropna()

    def absent_columns(self) -> list[str]:
        """Return the core columns that are missing from every file."""
        positions = self._layouts.agg(
            *[F.max(f"at_{name}") for name in PANEL_COLUMNS]
        ).first()
        return [
            name
            for name, position in zip(PANEL_COLUMNS, positions, strict=True)
            if position is None or position < 0
        ]

    def desk_count(self) -> int:
        """Return the number of distinct desks with at least one file."""
        return self._layouts.select("desk_id").distinct().count()

    def _texts(self) -> DataFrame:
        date_header_expr = "coalesce(date_heading, string(raise_error('There is no date column in ' || file_path)))"
        position_cols = {
            "panel_date": "at_date",
            **{name: f"at_{name}" for name in PANEL_COLUMNS},
        }
        cell_exprs = [
            f"nullif(trim(get(cells, {position_col})), '') AS {name}"
            for name, position_col in position_cols.items()
        ]
        return (
            self._lines.filter("value != ''")
            .join(self._layouts, "file_path", "left")
            .filter(f"get(cells, at_date) IS DISTINCT FROM {date_header_expr}")
            .selectExpr("file_path", "desk_id", *cell_exprs)
        )


def read_panel_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of panel CSV files as typed rows. See ``PanelFiles`` for the format."""
    return PanelFiles(spark, path).rows()


def _split_csv_line(line: Column) -> Column:
    """Split a line on commas outside quotes. Most lines have no quotes and use a much faster plain split."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    unquoted_cells = F.transform(raw_cells, lambda cell: F.replace(cell, F.lit('"')))
    return F.when(line.contains('"'), unquoted_cells).otherwise(F.split(line, ","))


def _parse_panel_column(name: str) -> Column:
    return (
        parse_iso_date(name) if name == "panel_date" else F.col(name).try_cast("double")
    )


def _layouts(lines: DataFrame) -> DataFrame:
    """Return each file's desk ID, original date header and column positions (-1 if missing)."""
    # The header is the first line containing the "d" of "date". Filtering on it avoids sorting the numeric rows.
    headers = (
        lines.filter(
            "file_block_start = 0 AND (contains(value, 'D') OR contains(value, 'd'))"
        )
        .withColumn("line_no", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(F.min_by("cells", "line_no").alias("written"))
        .withColumn(
            "header",
            F.expr(
                "transform(written, name -> replace(lower(trim(name)), 'panel_date', 'date'))"
            ),
        )
    )
    return headers.select(
        "file_path",
        F.zeroifnull(
            F.regexp_extract("file_path", DESK_ID_PATTERN, 1).try_cast("bigint")
        ).alias("desk_id"),
        F.expr("get(written, int(array_position(header, 'date')) - 1) AS date_heading"),
        *[
            F.expr(f"int(array_position(header, '{name}')) - 1 AS at_{name}")
            for name in ("date", *PANEL_COLUMNS)
        ],
    )
