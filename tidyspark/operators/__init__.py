"""DataFrame operators: cleaning steps, profiles, audits, text patterns, structure and quartiles."""
