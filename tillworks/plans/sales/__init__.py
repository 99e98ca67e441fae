"""Revenue and demand by month, category and product."""
