"""Small summary tables for dashboard charts, built from cleaned orders."""
