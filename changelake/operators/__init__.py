"""DataFrame -> DataFrame operators: change decoding, analytics, quality,
state reconstruction and monitoring."""
