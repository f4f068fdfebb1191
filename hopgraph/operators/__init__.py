"""DataFrame operators: adjacency aggregates, frontier searches, components, rank, sketches,
traversal steps and user-code application.  Each takes and returns DataFrames."""
