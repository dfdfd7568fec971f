"""Statistical models for procurement decisions, all trained and scored on Spark."""
