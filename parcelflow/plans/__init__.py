"""Composed jobs: loading, staging, modelling and reporting."""
