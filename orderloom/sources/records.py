"""Convert small in-memory collections, such as job log entries, to DataFrames."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few records. Unlike `createDataFrame`, this starts no Python workers."""
    records_json = json.dumps(list(records), default=str)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )
