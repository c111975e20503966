"""Event-time jobs over a topic of trip messages, run as Structured Streaming
queries with checkpoints."""
