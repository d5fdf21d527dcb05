"""Structured Streaming jobs that keep deliveries, mailboxes, vectors, impressions and rolling
latency current. Each query has its own checkpoint, so it resumes after a stop without losing or
repeating output; sinks written per micro-batch are keyed by batch id, so a replayed batch
overwrites its own output instead of appending twice."""
