"""Data sources: delivered files, topics, archives and recorded tables."""
