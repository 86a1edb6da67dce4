"""Predictive models, each trained with MLlib and evaluated on a holdout set."""
