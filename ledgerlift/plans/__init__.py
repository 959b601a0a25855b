"""Load jobs: which extracts run on which databases, and how their rows are published."""
