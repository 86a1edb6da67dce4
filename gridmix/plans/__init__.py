"""Analyses that combine generation, site and weather data."""
