"""Sales and stock reports that apply the same business rules as the extracts."""
