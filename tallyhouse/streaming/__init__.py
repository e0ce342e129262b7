"""Structured Streaming jobs whose results are unaffected by late data, redelivery or micro-batch size."""
