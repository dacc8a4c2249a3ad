"""Star schema loading: dimension merges, surrogate keys, facts and load orchestration."""
