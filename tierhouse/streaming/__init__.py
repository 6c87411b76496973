"""Structured Streaming counterparts of the daily batch loads, for feeds that arrive throughout the day."""
