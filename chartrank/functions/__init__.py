"""Column expressions: song identity, number parsing, distances, decays, tokens and CSV line rules."""
