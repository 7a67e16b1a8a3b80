"""Relational operators of the risk models and the reports built on them."""
