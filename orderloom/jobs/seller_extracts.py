"""Stored extracts of recent orders, partitioned by seller-side user."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.reports import access
from orderloom.schemas import DATE, INT, STRING, schema, string_schema
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.table import Partitioning, TableSpec
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Hashing the email gives a valid folder name for any address and keeps user identities out of directory listings.
SELLER_EXTRACTS = TableSpec(
    "seller_extracts",
    schema(
        string_schema(
            "email", "seller_np", "network_order_id", "provider_id", "buyer_mask"
        ),
        order_date=DATE,
        order_status=STRING,
        category=STRING,
        no_key=INT,
    ),
    Partitioning("recipient", "sha2(email, 256)", STRING),
)


def write_extracts(
    warehouse: Warehouse,
    orders: DataFrame,
    seller_access: DataFrame,
    buyers: DataFrame,
    since: date,
) -> DataFrame:
    """Atomically overwrite all extracts, so that users with revoked access have none, and return the stored rows.

    Files from earlier runs are not deleted here. Revoked users' folders are logged right away: see `find_stale_folders`.
    """
    extracts = warehouse.store(
        SELLER_EXTRACTS,
        access.build_seller_extract(orders, seller_access, buyers, since),
    )
    for folder in find_stale_folders(warehouse):
        log.warning(
            "access to this extract has ended, and it should be removed: %s", folder
        )
    return extracts


def find_stale_folders(warehouse: Warehouse) -> list[str]:
    """Return the folders from all earlier runs that still contain rows for users with no current extract."""
    table = warehouse.table(SELLER_EXTRACTS)
    fs = FileSystem(warehouse.spark, warehouse.root)
    active_users = set(table.current().partitions)
    recipients = {
        folder: folder.partition("/recipient=")[2]
        for folder in table.superseded_folders(keep_versions=1)
    }
    return [
        folder
        for folder, user in recipients.items()
        if user and user not in active_users and fs.exists(folder)
    ]


def read_extract(warehouse: Warehouse, email: str) -> DataFrame:
    """Read one user's extract. Partition pruning ensures that no other user's files are opened."""
    table = warehouse.table(SELLER_EXTRACTS)
    recipient_filter = F.col("recipient") == F.sha2(
        access.normalise_email(F.lit(email)), 256
    )
    return table.scan(table.current()).filter(recipient_filter).drop("recipient")
