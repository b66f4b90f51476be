"""Column expressions for time conversion, log tokenization and car telemetry."""
