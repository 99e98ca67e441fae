"""Product catalogue search and maintenance."""
