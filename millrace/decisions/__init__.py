"""Multi-criteria decision analysis and budget-constrained optimization."""
