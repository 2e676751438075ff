"""Table specs, readers and writers, and the raw extent line parser."""
