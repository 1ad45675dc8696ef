"""Fitted risk models: definitions, persistence, scoring and explanations."""
