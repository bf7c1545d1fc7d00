"""Spark ML models built on the shop's orders and page views.

Each model is trained only on data before a cutoff date and applied to the data that follows.
Where the actual outcome is known, it is returned alongside the prediction for evaluation.
"""
