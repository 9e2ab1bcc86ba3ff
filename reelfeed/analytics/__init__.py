"""Analytics tables for dashboards, browse lists and search, built from the dumps and feed log."""
