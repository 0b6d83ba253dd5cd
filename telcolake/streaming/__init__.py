"""Structured Streaming jobs over landed deliveries."""
