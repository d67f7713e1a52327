"""Models trained on orders. Results are deterministic across runs."""
