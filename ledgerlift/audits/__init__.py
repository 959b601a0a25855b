"""Data quality audits for source inconsistencies and rows that loads drop or overwrite."""
