"""Business keys for order rows, shipments and stores."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CompositeKey:
    """A multi-column key, compared column by column so that ('a', 'bc') never collides with ('ab', 'c')."""

    columns: tuple[str, ...]
    ignore_case: bool = False

    def parts(self, prefix: str = "") -> list[Column]:
        """Return the key expressions to compare, each aliased as `prefix` plus its column name."""
        normalise = F.lower if self.ignore_case else F.col
        return [normalise(name).alias(prefix + name) for name in self.columns]

    def names(self, prefix: str = "") -> list[str]:
        return [prefix + name for name in self.columns]

    def is_complete(self) -> Column:
        """Check that all key columns are non-null. A key containing a null matches nothing, including itself."""
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in self.columns))


# The transaction id comes first because its leading bytes vary, and most sort comparisons only read that prefix.
ORDER_KEY = CompositeKey(
    ("network_transaction_id", "network_order_id", "seller_np", "provider_id"),
    ignore_case=True,
)
SHIPMENT_KEY = CompositeKey(
    ("transaction_id", "order_id", "bpp_id", "order_created_at")
)

# Order and shipment hashes that are stable across feed items, staged rows and stored rows, despite differences in
# id casing and in whether a missing id is empty or null. Equal keys have equal hashes.
ORDER_HASH_SQL = "xxhash64(lower(ifnull(network_order_id, '')), lower(ifnull(network_transaction_id, '')))"
SHIPMENT_HASH_SQL = "xxhash64(ifnull(bpp_id, ''), ifnull(order_id, ''), ifnull(transaction_id, ''), order_created_at)"

PROVIDER_KEY_SQL = "lower(concat(seller_np, '_', provider_id))"


def provider_key() -> Column:
    """Build a network-wide store key, since provider ids are unique only per seller. Null if either id is null."""
    return F.expr(PROVIDER_KEY_SQL)
