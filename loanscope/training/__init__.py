"""Distributed training and tuning of decision trees, random forests and boosted ensembles."""
