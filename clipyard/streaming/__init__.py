"""Structured Streaming jobs: landing manifests, running totals and bucketed batching."""
