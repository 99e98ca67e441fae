"""Migration of customers and orders from legacy systems."""
