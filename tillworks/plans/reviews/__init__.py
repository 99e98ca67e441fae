"""Review validation and fake review detection."""
