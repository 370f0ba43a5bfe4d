"""Machine learning models for trip and text data.

Where possible, the data is pre-aggregated into a bounded number of weighted cells, so iterative
estimators make their passes over the cells instead of the raw rows.
"""
