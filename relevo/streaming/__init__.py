"""Structured Streaming jobs over the rater-judgment and pair feeds."""
