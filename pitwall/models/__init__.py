"""Ratings, fitted models, and the recommendations derived from them.

Iterative methods keep their parameters in DataFrames, which are written to shared storage on every iteration. Only
scalars, such as a step size or a few coefficients, are collected to the driver.
"""
