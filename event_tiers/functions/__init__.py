"""Column functions: decoding, typing and validating message payloads, and time buckets."""
