"""Clean raw order records into analysis-ready orders."""
