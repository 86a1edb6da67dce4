"""Spark jobs that relate wind generation to other fuels, installed capacity and the weather."""

__version__ = "0.1.0"
