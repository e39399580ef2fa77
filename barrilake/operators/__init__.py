"""Domain-agnostic DataFrame operators: joins, ranking, profiling, graph algorithms and neighbor search."""
