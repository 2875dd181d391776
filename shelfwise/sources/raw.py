"""Landed source files: the five raw feeds and the nested state lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SALES = "raw_sales"
RAW_PRODUCTS = "raw_products"
RAW_CUSTOMERS = "raw_customers"
RAW_COMPETITOR_PRICES = "raw_competitor_prices"
RAW_STATES = "raw_states"
RAW_TABLES = (RAW_SALES, RAW_PRODUCTS, RAW_CUSTOMERS, RAW_COMPETITOR_PRICES, RAW_STATES)


def landed_path(base_uri: str, name: str) -> str:
    return f"{base_uri.rstrip('/')}/{name}.parquet"


def ingest_parquet(spark: SparkSession, base_uri: str, name: str) -> DataFrame:
    """A landed Parquet file read unchanged (any Hadoop filesystem URI)."""
    return spark.read.parquet(landed_path(base_uri, name))


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns named ``parent_child``."""

    def walk(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from walk(field.dataType, path + [field.name])
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            yield ref.alias(separator.join(path))

    return df.select(*[c for f in df.schema.fields for c in walk(f.dataType, [f.name])])


def ingest_json_flat(spark: SparkSession, uri: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A landed JSON array of records, nested fields flattened to ``parent_child``."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return flatten(reader.json(uri))
