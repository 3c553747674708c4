"""Typed readers and writers for telemetry, feeds and saved results."""
