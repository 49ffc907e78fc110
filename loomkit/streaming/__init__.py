"""Structured Streaming: topic sources, hit decoding, watermarked windows and sinks."""
