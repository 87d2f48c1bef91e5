"""Atomic, idempotent sinks. Interrupted or repeated runs leave no partial or duplicate output."""
