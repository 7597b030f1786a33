"""Structured Streaming jobs: landing arrivals, validating them, and keeping balances and alerts current."""
