"""Running restartable streaming queries, and event-time watermark analysis."""
