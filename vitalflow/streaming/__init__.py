"""Structured Streaming jobs over a landing area of payload arrivals."""
