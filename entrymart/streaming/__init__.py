"""Structured Streaming jobs over file sources. All are restartable and none drops late data."""
