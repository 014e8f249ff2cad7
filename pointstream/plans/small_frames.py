"""Small DataFrames embedded in the plan as local relations, so reading them triggers no job."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of rows, such as K centers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def pinned(df: DataFrame) -> DataFrame:
    """Collect ``df`` into a local relation for reuse. Its size must be bounded by job arguments."""
    return create_small_df(df.sparkSession, df.collect(), df.schema)
