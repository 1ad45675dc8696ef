"""Spark jobs for loan default risk modelling, approval policy and monitoring."""

__version__ = "0.1.0"
