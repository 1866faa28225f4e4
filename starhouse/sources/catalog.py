"""The warehouse: Parquet tables whose current versions are named by one commit.

A table's rows lie in a version folder ``<root>/<table>/v-<id>``, which is written
once and never changed.  A commit is one row in ``<root>/commits`` that names the
version and the schema of every table.  It is stored last, as one file, so readers
see all tables of a change or none of them; a change that stops midway leaves what
was there before.  The tables are found from their folder alone, in any session.

A commit may carry a label, such as a landing date, under which its tables can be
read for good.  Replaced versions stay on disk until someone removes them.  One
writer at a time may change a warehouse; any number may read it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT = "number long, label string, tables map<string, struct<version: string, schema: string>>"


class Change:
    """Versions of tables that a commit will make current together."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables: dict[str, dict[str, str | None]] = {}

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the table's next version; returns it as stored."""
        version = f"v-{uuid.uuid4().hex}"
        path = f"{self.warehouse.root}/{name}/{version}"
        df.write.option("compression", "zstd").parquet(path)
        stored = self.warehouse.spark.read.schema(df.schema).parquet(path)
        self.tables[name] = {"version": version, "schema": stored.schema.json()}
        return stored

    def define(self, name: str, schema: StructType) -> None:
        """Make the table empty, with the columns of ``schema``."""
        self.tables[name] = {"version": None, "schema": schema.json()}


class Warehouse:
    """The tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _state(self, label: str | None = None) -> tuple[int, dict]:
        """Number and tables of the last commit (with ``label``); (0, {}) if there is none."""
        commits = self._commits()
        if commits is None:
            return 0, {}
        last = commits.where(F.lit(label is None) | (F.col("label") == F.lit(label))).orderBy(F.desc("number")).first()
        return (last["number"], {n: t.asDict() for n, t in last["tables"].items()}) if last else (0, {})

    def _load(self, name: str, table: Mapping[str, str | None]) -> DataFrame:
        schema = StructType.fromJson(json.loads(table["schema"]))
        if table["version"] is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{table['version']}")

    @contextmanager
    def change(self, label: str | None = None, empty_others: bool = False) -> Iterator[Change]:
        """Collect new versions of tables and make them current together at the end.

        An exception inside leaves the warehouse as it was.  With ``empty_others``,
        tables that the change does not name lose their rows and keep their columns.
        """
        new = Change(self)
        yield new
        number, tables = self._state()
        if empty_others:
            tables = {n: t | {"version": None} for n, t in tables.items()}
        row = (number + 1, label, tables | new.tables)
        self.spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def labels(self) -> list[str]:
        """Labels of the commits, sorted."""
        commits = self._commits()
        return [] if commits is None else [r[0] for r in commits.select("label").dropna().distinct().orderBy("label").collect()]

    def tables(self, label: str | None = None) -> list[str]:
        """Names of the tables, sorted."""
        return sorted(self._state(label)[1])

    def exists(self, name: str) -> bool:
        return name in self._state()[1]

    def read(self, name: str, label: str | None = None) -> DataFrame:
        """The table as it is now, or as the last commit with ``label`` left it."""
        return self.read_all([name], label)[name]

    def read_all(self, names: Iterable[str] | None = None, label: str | None = None) -> dict[str, DataFrame]:
        """Tables (by default, all) as one commit names them, so they fit together."""
        tables = self._state(label)[1]
        missing = set(names or ()) - set(tables)
        if missing:
            raise LookupError(f"no table {', '.join(sorted(missing))} in {self.root}" + (f" for {label}" if label else ""))
        return {n: self._load(n, tables[n]) for n in (names if names is not None else sorted(tables))}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows and columns with ``df`` in one step; returns the table as stored."""
        with self.change() as new:
            return new.put(name, df)

    def truncate(self, names: Iterable[str] | None = None) -> None:
        """Empty tables (by default, all) together, keeping their columns."""
        tables = self._state()[1]
        with self.change() as new:
            new.tables.update({n: tables[n] | {"version": None} for n in (names if names is not None else tables) if n in tables})

    def register_views(self, prefix: str = "") -> None:
        """Make every table, as it is now, a temporary view for SQL."""
        for name, table in self.read_all().items():
            table.createOrReplaceTempView(prefix + name)

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """(table_name, rows) for each table: one job scanning the tables in parallel."""
        out = self.spark.createDataFrame([], "table_name string, rows long")
        for name, table in self.read_all(names).items():
            out = out.unionByName(table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
        return out

    def copy_from(self, source: Warehouse, names: Iterable[str] | None = None) -> list[str]:
        """Take over tables of ``source`` (by default, all) in one step; returns those that were written.

        A table is written only if its columns or the digest of its rows differ from
        the copy here, read anew, so a copy that was damaged is replaced as well.
        """
        here = self._state()[1]
        with self.change() as new:
            for name, table in source.read_all(names).items():
                if name not in here or here[name]["schema"] != table.schema.json() or not self._same_rows(name, here[name], table):
                    new.put(name, table)
        return list(new.tables)

    def _same_rows(self, name: str, stored: Mapping[str, str | None], table: DataFrame) -> bool:
        wanted = rows_digest(table)
        try:
            return rows_digest(self._load(name, stored)) == wanted
        except (PySparkException, Py4JJavaError):  # the copy cannot be read any more
            return False

    def locations(self) -> dict[str, str]:
        """Folder of each table's Parquet files, for engines other than Spark; emptied tables have none."""
        return {n: f"{self.root}/{n}/{t['version']}" for n, t in self._state()[1].items() if t["version"]}


def rows_digest(df: DataFrame) -> tuple:
    """Row count and two sums over row hashes: equal for equal rows in any order."""
    low, high = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), F.hash(*(F.col(f"`{c}`") for c in df.columns))
    return tuple(df.agg(F.count("*"), F.sum(low.cast("decimal(20)")), F.sum(high.cast("long"))).first())
