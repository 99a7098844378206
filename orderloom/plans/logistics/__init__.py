"""The logistics pipeline and the reports over its shipment master."""
