"""Single entry point that runs the cleaning, analysis and dashboard jobs in order."""
