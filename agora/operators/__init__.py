"""Batch operators, one module per area: graph, graph algorithms, profiles, reviews,
text index, posts and recommendation.  Each takes and returns DataFrames."""
