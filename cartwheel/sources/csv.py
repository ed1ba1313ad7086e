"""CSV readers, including one for files whose last field holds unquoted commas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", multiline: bool = False) -> DataFrame:
    """Header CSV under a declared schema (no inference pass over the data)."""
    return (spark.read.option("header", True).option("sep", sep).option("escape", '"')
            .option("multiLine", multiline).schema(schema).csv(path))


def read_ragged_csv(spark: SparkSession, path: str, schema: StructType, glue: str = "",
                    header: str | None = None) -> DataFrame:
    """Header CSV whose last field may contain unquoted separators.

    Each line is split into at most ``len(schema)`` pieces, so everything after the last
    regular comma stays in the last field, whatever its length; commas inside that field are
    replaced by ``glue``. Fields are then cast to the declared types (bad values become null).
    Header lines (by default the column names joined by commas) are dropped wherever they
    occur, so a folder of part files each carrying a header reads correctly.
    """
    names = schema.names
    lines = spark.read.text(path)
    header = header if header is not None else ",".join(names)
    parts = F.split(F.col("value"), ",", len(names))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = parts[i]
        if i == len(names) - 1:
            raw = F.regexp_replace(raw, ",", glue)
        cols.append(F.when(raw == "", None).otherwise(raw).try_cast(field.dataType).alias(field.name))
    return lines.where(F.col("value") != header).select(*cols)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Part files with a header each, in a new folder; quotes inside a field are doubled."""
    df.write.option("header", True).option("sep", sep).option("escape", '"').csv(path)

