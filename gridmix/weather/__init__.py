"""Analyses of observed and forecast weather."""
