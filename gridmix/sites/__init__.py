"""Analyses of the planning register: wind sites, their capacity, geography and clusters."""
