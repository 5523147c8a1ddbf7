"""DataFrame operators: record parsing, pivots, backfill mapping, graphs, similarity, sketches."""
