"""Supplier updates and scorecards."""
