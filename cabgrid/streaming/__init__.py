"""Structured Streaming jobs over landed file versions."""
