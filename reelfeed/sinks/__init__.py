"""Output sinks: tables backed by committed directories, document collections and TSV files."""
