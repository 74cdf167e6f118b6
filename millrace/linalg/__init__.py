"""Matrix products and per-vector reductions."""
