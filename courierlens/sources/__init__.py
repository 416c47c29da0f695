"""Readers and writers: stored tables, raw CSV order lines, the city lookup."""

from courierlens.sources.tables import read_city_dim, read_csv_lines, read_orders, read_table

__all__ = ["read_city_dim", "read_csv_lines", "read_orders", "read_table"]
