"""Entity resolution for stores that appear under multiple provider keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.feed_rules import is_six_digits
from orderloom.functions.keys import provider_key
from orderloom.functions.text import has_text
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import materialize, temporary_scratch


def cluster_provider_keys(orders: DataFrame) -> DataFrame:
    """Return each provider key with its cluster's minimum key and size.

    Keys that have used the same store name and pincode are clustered transitively. Each key is linked only to the
    minimum key at that address, so even a widely shared name adds just one edge per key.
    """
    has_address = has_text("seller_name") & is_six_digits("seller_pincode")
    # The pincode has a fixed length, so concatenating it with the name cannot cause collisions.
    address = F.when(has_address, F.concat("seller_pincode", "seller_name"))
    listings = materialize(
        orders.select(provider_key().alias("node"), address.alias("address"))
        .dropna(subset="node")
        .distinct()
    )
    listings_with_address = listings.dropna()
    min_keys = listings_with_address.groupBy("address").agg(F.min("node").alias("b"))
    edges = join_summary(listings_with_address, min_keys, ["address"]).selectExpr(
        "node AS a", "b"
    )
    with temporary_scratch(orders.sparkSession) as scratch:
        components = materialize(connected_components(edges, scratch))

    members = listings.select("node").distinct().join(components, "node", "left")
    members = members.selectExpr(
        "node AS provider_key", "coalesce(root, node) AS cluster_key"
    )
    non_root_counts = components.groupBy(F.col("root").alias("cluster_key")).agg(
        F.count("*").alias("others")
    )
    return join_summary(members, non_root_counts, ["cluster_key"], "left").selectExpr(
        "provider_key", "cluster_key", "1 + coalesce(others, 0) AS cluster_size"
    )
