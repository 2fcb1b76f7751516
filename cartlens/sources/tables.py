"""Readers for the two retail feeds and their small companion tables.

Every reader takes the folder that holds the tables and reads ``<folder>/<name>.parquet``
with a declared schema, so a change in the files fails loudly instead of silently
changing types.  Column selection and filters placed on the result reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BASKET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("member_number", T.LongType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PAIR_PROBES_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("antecedent", T.ArrayType(T.StringType())),
        T.StructField("consequent", T.ArrayType(T.StringType())),
    ]
)

SEQUENCE_PROBES_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grocery purchase lines, one row per item bought (copies of a line possible)."""
    return read_table(spark, tables_dir, "basket_lines", BASKET_LINES_SCHEMA)


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online-shop invoice lines, one row per product line (exact repeats possible)."""
    return read_table(spark, tables_dir, "invoice_lines", INVOICE_LINES_SCHEMA)


def read_pair_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named rules (antecedent and consequent item lists) whose measures are wanted."""
    return read_table(spark, tables_dir, "pair_probes", PAIR_PROBES_SCHEMA)


def read_sequence_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lists to be matched against whole baskets."""
    return read_table(spark, tables_dir, "sequence_probes", SEQUENCE_PROBES_SCHEMA)


def read_item_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand of each grocery item, by its usual name (null for items without one)."""
    return read_table(spark, tables_dir, "item_brands", "item_name string, brand string")


def read_variable_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data dictionary of the invoice feed, with the types the file carries."""
    return read_table(spark, tables_dir, "variable_notes")
