"""Forecasts and fitted models.

Spark aggregates the sales into each model's sufficient statistics in one or a few passes. The problems
then solved locally scale with the number of periods or products, never with the number of sales.
"""
