"""Skew-resistant DataFrame operators shared by the jobs. None sends all rows of a key to one task."""
