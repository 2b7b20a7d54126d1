"""Regression and classification models for daily mood.

All models train on a DataFrame of examples with the day key columns, ``inputs`` (an array of doubles) and ``label``
(the target value or zero-based class index).
"""
