"""Batch jobs: file publishing and loading, archive and dump maintenance, and catalog rebuilds."""
