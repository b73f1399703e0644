"""Warehouse storage: layer namespaces, tables and the write modes of a load.

A :class:`Warehouse` keeps every table as Parquet under one shared root folder
(``<root>/<layer>/<table>``) and registers it in the Spark catalog as
``<prefix><layer>.<table>``.  Tables are external (explicit location).

A replacing write goes to a new folder, and the table is pointed at it once the
write has succeeded.  A job that fails leaves the table as it was, and a query
that reads the old rows can finish.  Where the rows of each table lie is kept
under ``<root>/_locations``, so that a new application can attach to them.  One
record there may name the folders of several tables; :meth:`Warehouse.snapshot`
resolves a layer through these records, so it never mixes old and new tables.
Views are kept by their queries under ``<root>/_views``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from time import time_ns
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import ddl
from ledgerline.session import folder_size, remove_folder

LAYERS = ("bronze", "silver", "gold")


class TargetNotEmptyError(RuntimeError):
    """A write-if-empty load met a table that already holds rows."""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    prefix: str = "dwh_"
    run_date: str = "2025-06-01"
    written: dict = field(default_factory=dict)
    # Content fingerprints of the tables written last, see ``fingerprint``.
    fingerprints: dict = field(default_factory=dict)
    # Folders that this object has written, for ``clean_up``.
    made: list = field(default_factory=list)

    # -- names -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    # -- namespaces and tables --------------------------------------------
    def create_layers(self, layers=LAYERS) -> None:
        """Create each layer's namespace if it does not exist."""
        for layer in layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                f"LOCATION '{self.root.rstrip('/')}/{layer}'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def ensure_table(self, layer: str, table: str, schema: T.StructType, comment: str | None = None,
                     partitioned_by: tuple[str, ...] = ()) -> None:
        """Create a table only if missing, keeping existing rows; partition columns come last in ``schema``."""
        self.create_layers([layer])
        note = f" COMMENT '{comment}'" if comment else ""
        parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({ddl(schema)}) "
            f"USING parquet{parts} LOCATION '{self.path(layer, table)}'{note}")

    def recreate_table(self, layer: str, table: str, schema: T.StructType, truncate: bool = True) -> None:
        """Recreate the table with the given schema, emptied unless ``truncate`` is False.

        Skipping the truncation is for a table whose contents the caller
        replaces right away.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self.ensure_table(layer, table, schema)
        home = self.path(layer, table)
        if self.folders(layer).get(table, home) != home:
            self._record([(layer, table, home)])
        if truncate:
            self.spark.createDataFrame([], schema).write.insertInto(self.name(layer, table), overwrite=True)

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a table or view by layer and name."""
        return self.spark.table(self.name(layer, table))

    def fresh(self, layer: str, table: str, session: SparkSession | None = None) -> DataFrame:
        """Read a table after dropping any cached file listing, in ``session`` (default: the warehouse's)."""
        session = session or self.spark
        session.catalog.refreshTable(self.name(layer, table))
        return session.table(self.name(layer, table))

    # -- writes ------------------------------------------------------------
    def _new_folder(self, path: str) -> str:
        folder = f"{path}__{uuid4().hex}"
        self.made.append(folder)
        return folder

    def _made_in_place(self, layer: str, table: str) -> None:
        if self.path(layer, table) not in self.made:
            self.made.append(self.path(layer, table))

    def scratch(self, df: DataFrame) -> DataFrame:
        """Store intermediate rows that belong to no table and read them back."""
        folder = self._new_folder(f"{self.root.rstrip('/')}/_scratch/rows")
        df.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def stage(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None) -> str:
        """Store new rows of a table (projected to its columns) beside the current ones; returns their folder.

        Their number and fingerprint are taken during the write.
        """
        schema = schema or df.schema
        self.ensure_table(layer, table, schema)
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        folder = self._new_folder(self.path(layer, table))
        obs = Observation(f"rows_{layer}_{table}")
        df.observe(obs, F.count(F.lit(1)).alias("rows"), *row_sums(df)).write.parquet(folder)
        found = obs.get
        self.written[(layer, table)] = int(found["rows"])
        self.fingerprints[(layer, table)] = "".join(f"{int(found[name] or 0) % (1 << 64):016x}" for name in ("sum0", "sum1"))
        return folder

    def _record(self, places: list[tuple[str, str, str | None]]) -> None:
        """Write down in which folder the rows of some tables lie: a single file, which appears as a whole."""
        rows = [(*place, time_ns()) for place in places]
        self.spark.createDataFrame(rows, "layer string, table string, folder string, written bigint") \
            .coalesce(1).write.parquet(self._new_folder(f"{self.root.rstrip('/')}/_locations/record"))

    def switch(self, layer: str, folders: dict[str, str | None]) -> None:
        """Make staged rows the current ones of their tables, all at once for readers of ``snapshot``.

        A table without a folder is dropped.
        """
        self._record([(layer, table, folder) for table, folder in folders.items()])
        for table, folder in folders.items():
            if folder is None:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
            else:
                self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{folder}'")

    def full_refresh(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None) -> int:
        """Replace the table's contents with ``df`` (projected to the table's columns); returns rows written."""
        self.switch(layer, {table: self.stage(df, layer, table, schema)})
        return self.written[(layer, table)]

    def folders(self, layer: str) -> dict[str, str]:
        """The folder of the current rows of each table of a layer that was replaced at least once."""
        if not folder_size(self.spark, f"{self.root.rstrip('/')}/_locations"):
            return {}
        places = self.spark.read.parquet(f"{self.root.rstrip('/')}/_locations/*").where(F.col("layer") == layer)
        latest = places.groupBy("table").agg(F.max_by("folder", "written").alias("folder"))
        return {r["table"]: r["folder"] for r in latest.where("folder is not null").collect()}

    def snapshot(self, layer: str) -> dict[str, DataFrame]:
        """The current tables of a layer, as they were at one moment, whatever loads do meanwhile."""
        return {table: self.spark.read.parquet(folder) for table, folder in self.folders(layer).items()}

    def attach(self, layer: str, schemas: dict[str, T.StructType]) -> None:
        """Register the layer's stored tables and views that this application does not know yet."""
        folders = self.folders(layer)
        for table, schema in schemas.items():
            if not self.exists(layer, table):
                self.ensure_table(layer, table, schema)
                if table in folders:
                    self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{folders[table]}'")
        self._attach_views(layer)

    def clean_up(self) -> int:
        """Delete what this object has stored and no table needs any longer; returns the bytes freed.

        That is rows of earlier loads, of loads that broke off, and intermediate
        ones; what other applications have stored stays.  Nobody may read the
        warehouse meanwhile.  The places of all tables are written down anew
        before older records go, so a clean-up that breaks off harms no table and
        can be repeated.
        """
        places = [(layer, table, folder) for layer in LAYERS for table, folder in self.folders(layer).items()]
        is_record = lambda folder: "/_locations/" in folder
        if len(list(filter(is_record, self.made))) > 1:
            self._record(places)
        moved = {(layer, table) for layer, table, _ in places}
        needed = {folder for *_, folder in places} | set(list(filter(is_record, self.made))[-1:])
        needed |= {self.path(layer, table) for layer, table in self.written if (layer, table) not in moved}
        freed = 0
        for folder in [f for f in self.made if f not in needed]:
            freed += folder_size(self.spark, folder)
            remove_folder(self.spark, folder)
            self.made.remove(folder)
        return freed

    def write_truncate(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None) -> int:
        """Replace the table's contents in place; returns rows written.

        For raw copies that a rerun rebuilds from their source anyway.
        """
        schema = schema or df.schema
        self.ensure_table(layer, table, schema)
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        self._made_in_place(layer, table)
        obs = Observation(f"rows_{layer}_{table}_direct")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(self.name(layer, table), overwrite=True)
        rows = int(obs.get["rows"])
        self.written[(layer, table)] = rows
        return rows

    def write_if_empty(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None) -> int:
        """Append ``df`` only into a missing or empty table; refuse a table that holds rows."""
        schema = schema or df.schema
        if self.exists(layer, table) and not self.table(layer, table).isEmpty():
            raise TargetNotEmptyError(f"{self.name(layer, table)} already holds rows")
        self.ensure_table(layer, table, schema)
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        self._made_in_place(layer, table)
        obs = Observation(f"rows_{layer}_{table}_append")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(self.name(layer, table))
        rows = int(obs.get["rows"])
        self.written[(layer, table)] = rows
        return rows

    def append_rows(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None) -> None:
        """Add rows and keep the old ones."""
        schema = schema or df.schema
        self.ensure_table(layer, table, schema)
        df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) \
          .write.insertInto(self.name(layer, table))

    def overwrite_partition(self, df: DataFrame, layer: str, table: str, schema: T.StructType,
                            column: str, value: int) -> None:
        """Replace one partition (``column`` = ``value``) with ``df``; repeating the write is idempotent."""
        self.ensure_table(layer, table, schema, partitioned_by=(column,))
        cols = [f for f in schema.fields if f.name != column]
        view = f"__part_{layer}_{table}"
        df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in cols]).createOrReplaceTempView(view)
        names = ", ".join(f"`{f.name}`" for f in cols)
        session = df.sparkSession
        session.sql(f"INSERT OVERWRITE TABLE {self.name(layer, table)} PARTITION (`{column}` = {int(value)}) "
                    f"SELECT {names} FROM {view}")
        session.catalog.dropTempView(view)

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Name a SQL query over the warehouse's tables; the view follows them and stores no rows.

        The query is kept with the warehouse, so later applications get the view
        when they attach to it.
        """
        named = query
        for other in LAYERS:
            named = named.replace(f"{self.database(other)}.", f"<{other}>.")
        row = self.spark.createDataFrame([(layer, name, named, time_ns())], "layer string, view string, query string, written bigint")
        row.coalesce(1).write.parquet(f"{self.root.rstrip('/')}/_views/{uuid4().hex}")
        self.create_layers([layer])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, name)} AS {query}")

    def _attach_views(self, layer: str) -> None:
        if not folder_size(self.spark, f"{self.root.rstrip('/')}/_views"):
            return
        stored = self.spark.read.parquet(f"{self.root.rstrip('/')}/_views/*").where(F.col("layer") == layer)
        latest = stored.groupBy("view").agg(F.max_by("query", "written").alias("query"), F.max("written").alias("written"))
        # In the order of their making, as a view may read an earlier one.
        for row in latest.orderBy("written").collect():
            query = row["query"]
            for other in LAYERS:
                query = query.replace(f"<{other}>.", f"{self.database(other)}.")
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, row['view'])} AS {query}")


LOAD_TIME = "dwh_create_date"


def row_sums(df: DataFrame) -> list[Column]:
    """Two sums of row hashes, which together are the same for the same rows in any order, and else practically never.

    Every value counts with its column, and every copy of a row; the load time
    doesn't.  A NULL leaves a hash as it is, so each value's absence is hashed too.
    """
    values = [part for name in df.columns if name != LOAD_TIME for part in (F.col(name).isNull(), F.col(name))]
    return [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (0, 1)]


def stamp_load_time(df: DataFrame, at=None, column: str = LOAD_TIME) -> DataFrame:
    """Fill the load-time column, with the current time unless ``at`` is given."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, order and rename columns (source name -> business name)."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])
