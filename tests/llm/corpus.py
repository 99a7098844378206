"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "document",
        "document_key",
        "text_key",
        "row_no",
        "range_no",
        "size",
        "draw",
        "digest",
        "sketch",
        "node",
    ),
    *(
        "bucket",
        "key",
        "label",
        "position",
        "start",
        "epochs",
        "kept",
        "score",
        "shard",
        "length",
        "odd.name",
    ),
)

# Disable automatic broadcast joins and keep multiple shuffle partitions even for small inputs.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


LONG_TEXT = generate_text("long", 60_000)

EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c", "b"),
    (903, "one", "b"),
    (904, " ONE\n", "É"),
    (905, "no\xa0break Été été भंडार 🍲 \x00 \x1c", "a"),
    (906, LONG_TEXT, "a"),
    (907, "a row that comes three times", "b"),
    (907, "a row that comes three times", "b"),
    (907, "a row that comes three times", "b"),
    (908, "one id with this text", "a"),
    (908, "and also with quite another", "b"),
    (None, "a text without an id", None),
    (None, None, None),
    (-(2**63), "the smallest id", ""),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Materialize the rows as three files, with `COLLIDING_COLUMNS` added. Missing trailing values are null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (
        F.lit("extra").alias(name)
        for name in COLLIDING_COLUMNS
        if name not in schema.names
    )
    return materialize(
        spark.createDataFrame(table).repartition(3).select("*", *extra_columns)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
