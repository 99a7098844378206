"""Dashboard reports over the order table, the shipment master and the lookup tables."""
