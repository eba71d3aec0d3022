"""Relational building blocks shared by the datasets."""
