"""Spark jobs over workplace-safety inspections, their citations and the rules they cite."""

__version__ = "0.1.0"
