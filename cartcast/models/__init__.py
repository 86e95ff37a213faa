"""Models that score user-item pairs, and their validation."""
