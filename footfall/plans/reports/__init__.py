"""Reports on the stored star schema."""
