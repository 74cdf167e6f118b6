"""Warehouse table writes and ad hoc queries."""
