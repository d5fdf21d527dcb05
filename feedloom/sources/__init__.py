"""Typed readers of the system-of-record tables, logs and stores, and the sinks jobs write to."""
