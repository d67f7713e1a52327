"""Exploratory analysis of cleaned orders: statistics, outliers and revenue breakdowns."""
