"""DataFrame operators: chart aggregates, ranking signals, geography, cleaning, search and top-k."""
