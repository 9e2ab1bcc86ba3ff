"""Data quality audits that catch problems in files, messages, keys and titles early."""
