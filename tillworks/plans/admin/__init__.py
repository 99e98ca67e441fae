"""Jobs to load, release, back up, restore and share the database."""
