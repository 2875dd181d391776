"""The lake: raw, cleaned and mart layers stored as catalog tables.

Each layer of an environment is a catalog namespace ``<env>_<layer>``; its
tables are external Parquet tables under ``<root>/<env>/<layer>/<table>``, so a
full overwrite works the same whether or not the catalog already knows the
table, and a new load may change the schema.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW, CLEAN, MART, CHECKS = "raw", "clean", "mart", "checks"


@dataclass(frozen=True)
class Column:
    """Declared type and description of a published column."""

    type: str
    comment: str


def default_root(spark: SparkSession) -> str:
    """The lake root under the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwise"


@dataclass
class Lake:
    spark: SparkSession
    root: str
    environment: str = "dev"

    def namespace(self, layer: str) -> str:
        return f"{self.environment}_{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"`{self.namespace(layer)}`.`{name}`"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.environment}/{layer}/{name}"

    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}`")

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (),
                  accept: Callable[[], object] | None = None) -> DataFrame:
        """Full, idempotent replace of a table, schema included; returns the stored table.

        The rows go to a folder of their own first; only when they are complete, and ``accept`` doesn't
        raise, does the name point to them. A table with the same columns as before switches in one catalog
        step, so readers always find it; only a new schema makes it vanish for a moment. A failed write
        leaves the table as it was. Folders of earlier versions stay.
        """
        self.ensure_namespace(layer)
        full, place = self.table_name(layer, name), self.location(layer, name)
        version = uuid4().hex
        staged = self.table_name(layer, f"{name}_{version}")
        made = f"{place}/{version}" if self._exists(place) else place
        writer = df.write.format("parquet").option("compression", "zstd").option("path", f"{place}/{version}")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(staged)
        try:
            if accept:
                accept()
        except Exception:
            self.spark.sql(f"DROP TABLE {staged}")
            self._delete(made)
            raise
        known = self.spark.catalog.tableExists(full)
        if known and not partition_by and _columns(self.spark, full) == _columns(self.spark, staged):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{place}/{version}'")
            self.spark.sql(f"DROP TABLE {staged}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            self.spark.sql(f"ALTER TABLE {staged} RENAME TO {full}")
        return self.spark.table(full)

    def _exists(self, path: str) -> bool:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(place)

    def _delete(self, made: str) -> None:
        """Deletes a folder that this call has written."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(made)
        place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)

    def publish(self, df: DataFrame, layer: str, name: str, contract: Mapping[str, Column],
                table_comment: str = "", partition_by: Sequence[str] = ()) -> DataFrame:
        """Stores ``df`` with the declared column types, column and table comments."""
        declared = apply_contract(df, contract)
        stored = self.overwrite(declared, layer, name, partition_by)
        if table_comment:
            escaped = table_comment.replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {self.table_name(layer, name)} "
                           f"SET TBLPROPERTIES ('comment' = '{escaped}')")
        return stored

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, name))

    def column_comments(self, layer: str, name: str) -> DataFrame:
        """(table_name, column_name, comment) of a stored table, from the catalog."""
        cols = self.spark.catalog.listColumns(f"{self.namespace(layer)}.{name}")
        rows = [(name, c.name, c.description) for c in cols]
        return self.spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def _columns(spark: SparkSession, table: str) -> list[tuple]:
    """Name, type, comment and partitioning of each column of a stored table."""
    return [(c.name, c.dataType, c.description, c.isPartition) for c in spark.catalog.listColumns(table)]


def apply_contract(df: DataFrame, contract: Mapping[str, Column]) -> DataFrame:
    """Projects the contract's columns in order, cast, each carrying its comment."""
    return df.select(*[
        F.col(name).cast(spec.type).alias(name, metadata={"comment": spec.comment})
        for name, spec in contract.items()
    ])


def clustered(df: DataFrame, by: Sequence[str | SparkColumn], tiebreak: Sequence[str],
              partitions: int | None = None) -> DataFrame:
    """Lays rows out in ranges of ``by`` (split further by ``tiebreak`` so one hot
    value spreads over several files), sorted inside each file, so range filters
    on ``by`` skip files and row groups by their statistics."""
    keys = list(by) + list(tiebreak)
    return in_ranges(df, keys, partitions).sortWithinPartitions(*keys)


def in_ranges(df: DataFrame, keys: Sequence[str | SparkColumn], partitions: int | None = None) -> DataFrame:
    """Deals rows out in ranges of ``keys``, not sorted inside."""
    return df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
