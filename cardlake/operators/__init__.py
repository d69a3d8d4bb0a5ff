"""Reusable DataFrame operators: high-water extracts, history folds, as-of lookups,
skew-safe sequence neighbours and the analytic helpers built on them."""
