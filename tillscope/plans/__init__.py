"""Batch jobs that combine sources, operators and sinks, and publish to a caller-specified directory."""
