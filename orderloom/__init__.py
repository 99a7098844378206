"""Order, shipment and service-level analytics for a commerce network, on Apache Spark."""
