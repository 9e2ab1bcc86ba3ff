"""Streaming jobs that consume a topic or the update log. All can be stopped and restarted.

Data can arrive arbitrarily late, so no job sets a watermark that would drop rows.
"""
