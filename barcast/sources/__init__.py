"""Readers and decoders that parse raw inputs into typed rows, for both batch and streaming."""
