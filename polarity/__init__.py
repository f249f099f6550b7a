"""Sentiment analysis of short social-media posts on Spark.

Cleaning (``polarity.functions.text``), hashed term features
(``polarity.operators.features``), k-means pseudo-labels and multinomial
logistic classifiers (``polarity.operators.models``), evaluation metrics
(``polarity.operators.metrics``), the end-to-end jobs (``polarity.plans.jobs``),
feed parsing (``polarity.sources.feed``) and streaming jobs
(``polarity.streaming.feed``).
"""
