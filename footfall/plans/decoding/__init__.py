"""Jobs that decode raw messages into typed, deduplicated and enriched events."""
