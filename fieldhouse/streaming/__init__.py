"""Update tables incrementally with Structured Streaming, including late-arriving deliveries."""
