"""The warehouse: publisher, journal, author and articles as Parquet catalog tables.

Each table is an external Parquet table at ``<root>/<table>`` registered in a
catalog database, so the same rows are reachable by path and by SQL. Tables
are created only when absent; existing files keep their rows. Loads append by
column name; staging tables of a run are replaced, never appended to.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.schemas import AUTHOR_COLUMNS, WAREHOUSE
from scriptorium.session import list_folder, path_exists, remove_folder


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


class Warehouse:
    """Catalog database ``database`` whose tables live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "scholarly"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> DataFrame:
        """Create the database and any missing table; report each table's row count.

        Uses ``IF NOT EXISTS`` throughout, so running it again changes nothing.
        """
        self.create_database()
        for table, schema in WAREHOUSE.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) "
                f"USING parquet LOCATION '{self.path(table)}'"
            )
        return self.sizes()

    def sizes(self) -> DataFrame:
        """One row per warehouse table: table_name, n_rows."""
        counts = [
            self.table(t).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows")
            for t in WAREHOUSE
        ]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out

    def table(self, table: str) -> DataFrame:
        """Current rows of a warehouse table."""
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.spark.table(self.name(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` by column name; table columns the rows lack are written as NULL."""
        self._insert(table, rows, overwrite=False)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows``, which may be computed from the table itself, its whole content.

        They are complete in a folder of their own before the table is touched. If the job
        stops after that, :meth:`finish_replacements` puts them in place.
        """
        entry = f"{self.root}/replacements/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{entry}/rows")
        self._insert(table, self.spark.read.parquet(f"{entry}/rows"), overwrite=True)
        remove_folder(self.spark, entry)

    def finish_replacements(self) -> None:
        """Put complete replacements of interrupted jobs in place and mark them as done; every load does this first."""
        for table in WAREHOUSE:
            for entry in list_folder(self.spark, f"{self.root}/replacements/{table}"):
                if path_exists(self.spark, f"{entry}/rows/_SUCCESS") and not path_exists(self.spark, f"{entry}/done/_SUCCESS"):
                    self._insert(table, self.spark.read.parquet(f"{entry}/rows"), overwrite=True)
                    self.spark.range(1).write.mode("overwrite").parquet(f"{entry}/done")

    def _insert(self, table: str, rows: DataFrame, overwrite: bool) -> None:
        schema = WAREHOUSE[table]
        have = set(rows.columns)
        aligned = rows.select(
            *[
                (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
        aligned.write.insertInto(self.name(table), overwrite=overwrite)

    def seed(self, table: str, rows: DataFrame) -> None:
        """Append existing rows into a newly created table (rows keep their keys)."""
        self.append(table, rows)

    # Staging tables: one per run and subject, named from the run time in UTC.

    def write_staging(self, authors: DataFrame, name: str) -> str:
        """Create or replace the staging table ``name`` with the four author columns."""
        (
            authors.select(*AUTHOR_COLUMNS)
            .write.mode("overwrite")
            .format("parquet")
            .option("path", f"{self.root}/staging/{name}")
            .saveAsTable(self.name(name))
        )
        return name

    def register_staging(self, name: str, location: str) -> str:
        """Point the staging table ``name`` at a folder of staged-author Parquet files.

        A catalog entry only: the rows were written once, for many runs, by a
        partitioned write, and each run's table reads its own batch folder.
        """
        schema = T.StructType([T.StructField(c, T.StringType()) for c in AUTHOR_COLUMNS])
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(name)}")
        self.spark.sql(f"CREATE TABLE {self.name(name)} ({_ddl(schema)}) USING parquet LOCATION '{location}'")
        return name

    def register_stagings(self, locations: Mapping[str, str]) -> None:
        """:meth:`register_staging` for many tables (name: location), several at a time."""
        with ThreadPoolExecutor(8) as several:
            list(several.map(self.register_staging, locations, locations.values()))

    def read_staging(self, name: str) -> DataFrame:
        """The four author columns of a staging table; no rows when the table does not exist."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            schema = T.StructType([T.StructField(c, T.StringType()) for c in AUTHOR_COLUMNS])
            return self.spark.createDataFrame([], schema)
        return self.spark.table(self.name(name)).select(*AUTHOR_COLUMNS)

    def create_database(self) -> None:
        """Create only the catalog database (for staging-only use)."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")


def staging_name(run_ts: str | dt.datetime, subject: str) -> str:
    """``author_<yyyyMMdd>T<HHmmss>_<subject>``; a run time without zone is taken as UTC."""
    ts = run_ts if isinstance(run_ts, dt.datetime) else dt.datetime.fromisoformat(str(run_ts))
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f"author_{ts:%Y%m%dT%H%M%S}_{subject}"
