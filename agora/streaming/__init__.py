"""Structured Streaming jobs over the post and review feeds, and the rating table
that review batches are merged into."""
