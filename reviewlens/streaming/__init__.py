"""Structured Streaming jobs: raw review exports arriving in a landing folder are
cleaned, de-duplicated across the whole stream and kept as current tables."""
