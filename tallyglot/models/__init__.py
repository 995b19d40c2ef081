"""Statistical models fitted to word counts."""
