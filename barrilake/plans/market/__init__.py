"""Listing analytics: prices, time on market and geospatial analysis."""
