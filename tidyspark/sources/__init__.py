"""Records from stored upload lines, per-upload facts, whole-folder loading and CSV files."""
