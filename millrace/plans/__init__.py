"""Query plan helpers for truncating lineage, repartitioning scans and evaluating expensive columns only once."""
