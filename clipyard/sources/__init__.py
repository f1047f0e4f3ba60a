"""Readers and writers: raw corpus splits, manifests, audio files, tar shards, mix definitions."""
