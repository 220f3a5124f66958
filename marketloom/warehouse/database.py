"""Export the warehouse's six tables to a relational database, or import them from one."""

from marketloom.sources.jdbc import Database
from marketloom.warehouse.storage import DATE_COLUMNS, ID_COLUMNS, TABLES, Warehouse

# The watermark column that identifies each table's new rows. The id is preferred where there is one, since backfills
# and revisions add prices with old dates. Assets come first because the fact tables reference them.
WATERMARK_COLUMNS = {table: (DATE_COLUMNS | ID_COLUMNS)[table] for table in TABLES}


def export_tables(warehouse: Warehouse, database: Database) -> dict[str, int]:
    """Append the rows past each database table's watermark (max date or id), and return the row count per table."""
    release = warehouse.current()
    return {
        table: database.append_newer(release.read(table), table, column)
        for table, column in WATERMARK_COLUMNS.items()
    }


def import_tables(database: Database, warehouse: Warehouse) -> None:
    """Populate the warehouse's empty tables from the database tables of the same names. Extra columns are dropped.

    The database does not hold the raw panel, so only gold margins are available until the next daily run stores it.
    """
    database.check_connection(warehouse.spark)
    warehouse.create(
        {
            table: database.read(warehouse.spark, table, column)
            for table, column in WATERMARK_COLUMNS.items()
        }
    )
