"""Reusable DataFrame operators. They take column names and are independent of the warehouse schema."""
