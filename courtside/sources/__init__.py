"""Readers of the landed feeds: explicit schemas, batch or stream, and document decoding."""
