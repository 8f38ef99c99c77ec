"""Sentiment analytics for short messages on Spark.

Batch and streaming jobs share one set of DataFrame operators: validating and
storing submitted messages, cleaning text, building TF-IDF features, training
and evaluating a logistic-regression model, scoring JSON events with
Structured Streaming, and merging each result back into the stored messages.
"""

__version__ = "0.1.0"
