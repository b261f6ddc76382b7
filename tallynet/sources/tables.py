"""Load source tables by name from Parquet folders or the session catalog."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import write_folder
from tallynet.sources.schemas import TABLE_SCHEMAS


class TableNotFoundError(LookupError):
    """Raised when a required table does not exist."""


class TableSource(ABC):
    """Interface for loading tables by name."""

    @abstractmethod
    def optional(self, name: str) -> DataFrame | None:
        """Return the named table, or ``None`` if it does not exist."""

    def required(self, name: str) -> DataFrame:
        df = self.optional(name)
        if df is None:
            raise TableNotFoundError(f"the table {name!r} is not in {self}")
        return df


class FolderTableSource(TableSource):
    """Tables stored as ``<root>/<name>.parquet`` or ``<root>/<name>``.

    Tables listed in ``schemas`` skip schema inference, which avoids reading a Parquet footer.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root
        self.schemas = schemas or {}

    def path(self, name: str) -> str | None:
        return next(
            filter(
                Storage(self.spark).exists,
                (f"{self.root}/{name}.parquet", f"{self.root}/{name}"),
            ),
            None,
        )

    def optional(self, name: str) -> DataFrame | None:
        path = self.path(name)
        return (
            self.spark.read.load(path, "parquet", self.schemas.get(name))
            if path
            else None
        )

    def __str__(self) -> str:
        return f"the folder {self.root}"


class CatalogTableSource(TableSource):
    """Tables in one database of the session catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def optional(self, name: str) -> DataFrame | None:
        qualified_name = self.qualified(name)
        return (
            self.spark.table(qualified_name)
            if self.spark.catalog.tableExists(qualified_name)
            else None
        )

    def create_database(self, location: str) -> None:
        params = {"name": self.database, "location": location}
        self.spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :location", params)

    def drop_database(self) -> None:
        """Drop a database created by :meth:`create_database`. External table files are preserved."""
        self.spark.sql(
            "DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": self.database}
        )

    def register(self, name: str, path: str, schema: StructType | None = None) -> None:
        """Register a Parquet folder as an external table; the catalog does not manage its files."""
        self.spark.catalog.createTable(
            self.qualified(name), Storage(self.spark).absolute(path), "parquet", schema
        )

    def __str__(self) -> str:
        return f"the database {self.database}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return FolderTableSource(spark, root, TABLE_SCHEMAS).required(name)


def _is_path(table: str) -> bool:
    return "/" in table


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Read ``table`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    if not (Storage(spark).exists if _is_path(table) else spark.catalog.tableExists)(
        table
    ):
        raise TableNotFoundError(f"the table {table} does not exist")
    return spark.read.parquet(table) if _is_path(table) else spark.table(table)


def save_table(df: DataFrame, table: str, location: str) -> None:
    """Overwrite ``table``, resolved as in :func:`open_table`. Catalog tables are external and stored at ``location``."""
    if _is_path(table):
        write_folder(df, table)
    else:
        df.write.saveAsTable(
            table,
            "parquet",
            "overwrite",
            path=Storage(df.sparkSession).absolute(location),
        )
