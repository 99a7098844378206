"""Streaming detection of providers that appear in the order feed but are missing from the provider dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import tables
from orderloom.functions.keys import provider_key
from orderloom.functions.text import has_text
from orderloom.jobs.incremental import (
    FINGERPRINT_PARTITIONING,
    compute_fingerprints,
    part_holding,
)
from orderloom.operators import merge, order_items
from orderloom.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import runner

NEW_PROVIDERS = TableSpec(
    "new_providers",
    schema(provider_key=STRING, first_seen_at=TIMESTAMP_NTZ, first_record_id=LONG),
    FINGERPRINT_PARTITIONING,
    "xxhash64(provider_key)",
)


def start(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert each new provider into the dimension once and record its first occurrence in `NEW_PROVIDERS`.

    The streaming state holds the first occurrence per provider and is updated if an earlier row arrives late.
    """
    new_providers_table = warehouse.table(NEW_PROVIDERS)
    dimension = warehouse.table(tables.DIMENSIONS["provider_key"])

    def upsert_providers(batch_df: DataFrame) -> None:
        dimension.compact()
        table_slice = part_holding(
            new_providers_table, compute_fingerprints(batch_df, new_providers_table)
        )
        dim_version = dimension.current()
        existing = table_slice.candidates()
        externally_added = (
            dimension.read(dim_version)
            .distinct()
            .join(existing, "provider_key", "left_anti")
        )
        updates = batch_df.join(externally_added, "provider_key", "left_anti")
        table_slice.replace_candidates(
            merge.replace_by_key(existing, updates, ["provider_key"])
        )
        new_members = merge.find_new_members(
            updates.select("provider_key"), dimension.read(dim_version)
        )
        dimension.replace_partitions(new_members, [], dim_version)

    occurrence = F.struct(
        F.col("row_updated_at").alias("first_seen_at"),
        F.col("record_id").alias("first_record_id"),
    )
    first_occurrences = (
        order_items.land(feed)
        .filter(has_text("seller_np") & has_text("provider_id"))
        .groupBy(provider_key().alias("provider_key"))
        .agg(F.min(occurrence).alias("first"))
        .select("provider_key", "first.*")
    )
    return runner.start_stateful(
        warehouse, "new_providers", first_occurrences, upsert_providers, every
    )
