"""Market models: price indices, valuation, forecasting, segmentation and anomaly scoring.

``jobs`` runs each model on the input tables in a data directory.
"""
