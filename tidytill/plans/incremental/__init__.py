"""Incremental table updates. Every job is safe to rerun after an interruption."""
