"""Restocking, stock control and demand planning."""
