"""Parquet tables with atomic multi-table commits.

Spark commits each write separately, so a load that fails between two tables would expose partial results. Here
every write goes to a new folder that is invisible to readers. A small JSON manifest then lists the folders that
make up each table, and readers use the latest manifest. Folders are never modified or deleted, so queries get
snapshot isolation on the release they started with, and a failed job can simply be rerun. Only one writer at
a time is supported.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.schemas import INT, columns, conform_to_schema
from marketloom.sources.files import SharedFiles

PERIOD = "period"
STORED_YEAR = "stored_year"
WRITE = "write"
RELEASE_FILE = "{:012d}.json"
MetadataValue = int | str | None


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort order of a table's files.

    Rows are partitioned by the year of the ``by_year`` date column and sorted by the ``sorted_by`` columns, so that
    filters on those columns can skip most of each file.
    """

    by_year: str | None = None
    sorted_by: Sequence[str] = ()


class Release:
    """A read-only snapshot of the tables under ``root`` as of the latest published manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._files = SharedFiles(spark, f"{root}/_releases")
        self.number = self._files.last_number(RELEASE_FILE)
        manifest_json = (
            self._files.read(RELEASE_FILE.format(self.number))
            if self.number
            else '{"tables": {}, "notes": {}}'
        )
        self._contents = json.loads(manifest_json)

    @property
    def table_names(self) -> list[str]:
        """The sorted names of all tables in this release."""
        return sorted(self._contents["tables"])

    def note(self, name: str, default: MetadataValue = None) -> MetadataValue:
        """Return a metadata value published with the release, such as a stream's last micro-batch ID."""
        return self._contents["notes"].get(name, default)

    def schema(self, table: str) -> StructType:
        """Return the schema that a table was created with."""
        return StructType.fromJson(self._entry(table)["schema"])

    def row_count(self, table: str) -> int:
        """Return a table's row count, as recorded at append time."""
        return sum(self.folder_sizes(table))

    def folder_sizes(self, table: str) -> list[int]:
        """Return the row count of each of a table's folders, oldest first."""
        return list(self._entry(table)["folders"].values())

    def mark(self, table: str, column: str) -> date | int | None:
        """Return a tracked column's high-water mark from the manifest, so that loads need not scan the table."""
        value = self._entry(table)["marks"][column]
        return date.fromisoformat(value) if isinstance(value, str) else value

    def folders(self, table: str) -> list[str]:
        """Return a table's active data folders. Any other folder under it is superseded or was never published."""
        return [f"{self.root}/{folder}" for folder in self._entry(table)["folders"]]

    def read(self, table: str, periods: Collection[str] | None = None) -> DataFrame:
        """Read a whole table, or only the given ``periods`` of a table partitioned by period."""
        folders = [
            path
            for path in self.folders(table)
            if periods is None or _parse_partition_period(path) in periods
        ]
        return self._scan(table, folders).drop(STORED_YEAR)

    def read_with_year(self, table: str) -> DataFrame:
        """Read a table, including ``stored_year`` for partition pruning if it is partitioned by year."""
        return self._scan(table, self.folders(table))

    def read_writes(self, table: str, start: int = 0) -> DataFrame:
        """Read a table's folders from index ``start`` onward, including ``write`` and, if present, ``stored_year``."""
        return self._scan(table, self.folders(table)[start:], numbered=True)

    def added_since(self, earlier_release: "Release", table: str) -> DataFrame:
        """Read the rows written to a table since an earlier release, including any rewritten by compaction."""
        previous_folders = (
            set(earlier_release.folders(table))
            if table in earlier_release.table_names
            else set()
        )
        return self._scan(
            table,
            [path for path in self.folders(table) if path not in previous_folders],
        ).drop(STORED_YEAR)

    def _scan(
        self, table: str, folders: list[str], numbered: bool = False
    ) -> DataFrame:
        schema = self.schema(table)
        layout = self._layout(table)
        if not folders:
            return conform_to_schema(self.spark.range(1).drop("id"), schema).limit(0)
        if not layout.by_year and not numbered:
            return self.spark.read.schema(schema).parquet(*folders)
        partition_cols = [STORED_YEAR] if layout.by_year else []
        partition_schema = columns(**dict.fromkeys([WRITE, *partition_cols], INT))
        reader = self.spark.read.schema(
            StructType([*schema, *partition_schema])
        ).option("basePath", f"{self.root}/{table}")
        df = reader.parquet(*folders).select(*schema.names, *partition_schema.names)
        return df if numbered else df.drop(WRITE)

    def _layout(self, table: str) -> Layout:
        layout = self._entry(table)["layout"]
        return Layout(layout["by_year"], layout["sorted_by"])

    def _entry(self, table: str) -> dict:
        if table not in self._contents["tables"]:
            raise LookupError(f"There is no table {table!r} under {self.root}.")
        return self._contents["tables"][table]


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until published."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._unchanged = json.dumps(self._contents, indent=1)

    def create(
        self,
        table: str,
        schema: StructType,
        tracked_cols: Iterable[str] = (),
        layout: Layout | None = None,
    ) -> None:
        """Create an empty table if absent, with high-water marks for the date or integer ``tracked_cols``."""
        definition = {
            "schema": schema.jsonValue(),
            "layout": asdict(layout or Layout()),
        }
        empty_entry = {
            **definition,
            "folders": {},
            "writes": 0,
            "marks": dict.fromkeys(tracked_cols),
        }
        self._contents["tables"].setdefault(table, empty_entry)

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df``, conformed to the table's schema, and return the number of rows written."""
        entry = self._entry(table)
        layout = self._layout(table)
        observation = Observation()
        df = conform_to_schema(df, self.schema(table))
        folder = self._new_folder(table)
        partition_cols = [STORED_YEAR] if layout.by_year else []
        if layout.by_year:
            # Rebalancing writes a small year partition as one file and splits a large one across tasks.
            df = df.withColumn(STORED_YEAR, F.year(layout.by_year)).hint(
                "rebalance", STORED_YEAR
            )
        high_water_marks = F.to_json(
            F.struct(*[F.max(name).alias(name) for name in entry["marks"]])
        ).alias("marks")
        df = df.observe(observation, F.count("*").alias("rows"), high_water_marks)
        if layout.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.sorted_by)
        df.write.partitionBy(*partition_cols).parquet(f"{self.root}/{folder}")

        metrics = observation.get
        if metrics["rows"]:
            entry["folders"][folder] = metrics["rows"]
            entry["writes"] += 1
            for name, value in json.loads(metrics["marks"]).items():
                if entry["marks"][name] is None or value > entry["marks"][name]:
                    entry["marks"][name] = value
        return metrics["rows"]

    def replace_from(self, table: str, start: int, df: DataFrame) -> int:
        """Replace a table's folders from index ``start`` onward with ``df``. High-water marks are not lowered."""
        entry = self._entry(table)
        entry["folders"] = dict(list(entry["folders"].items())[:start])
        return self.append(table, df)

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite a table with ``df``, creating it if needed. ``df`` may be derived from the table itself."""
        self.create(table, df.schema)
        entry = self._entry(table)
        entry.update(folders={}, marks=dict.fromkeys(entry["marks"]))
        return self.append(table, df)

    def replace_periods(self, table: str, df: DataFrame, period: Column) -> None:
        """Overwrite only the date ``period`` partitions present in ``df``. Row counts are not recorded."""
        self.create(table, df.schema)
        entry = self._entry(table)
        folder = self._new_folder(table)
        with_period = conform_to_schema(df, self.schema(table)).withColumn(
            PERIOD, period
        )
        with_period.hint("rebalance", PERIOD).write.partitionBy(PERIOD).parquet(
            f"{self.root}/{folder}"
        )
        new_partitions = [
            f"{folder}/{name}"
            for name in SharedFiles(self.spark, f"{self.root}/{folder}").names(
                f"{PERIOD}=*"
            )
        ]
        latest_by_period = {
            _parse_partition_period(path): path
            for path in [*entry["folders"], *new_partitions]
        }
        entry["folders"] = dict.fromkeys(latest_by_period.values(), 0)

    def set_note(self, name: str, value: MetadataValue) -> None:
        """Set a metadata value to be published with the changes."""
        self._contents["notes"][name] = value

    def publish(self) -> None:
        """Commit all changes atomically by writing a new manifest. Does nothing if there are no changes."""
        manifest_json = json.dumps(self._contents, indent=1)
        if manifest_json != self._unchanged:
            self._files.publish(RELEASE_FILE.format(self.number + 1), manifest_json)

    def _new_folder(self, table: str) -> str:
        """Return a Hive-style partition path, unique per attempt so that unpublished writes are never reused."""
        return f"{table}/{WRITE}={self._entry(table)['writes'] + 1}/attempt=a{uuid.uuid4().hex}"


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[Draft]:
    """Yield a draft of the tables under ``root``, and publish it if the block exits without an error."""
    draft = Draft(spark, root)
    yield draft
    draft.publish()


def _parse_partition_period(folder: str) -> str:
    return folder.rpartition(f"/{PERIOD}=")[2]
