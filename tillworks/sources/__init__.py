"""Read the shop's tables and publish updates to them."""
