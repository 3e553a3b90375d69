"""Gradient-boosted regression trees: training, scoring and inspection as Spark jobs.

Implements histogram-based gradient boosting with regularized leaves (Friedman 2001, "Greedy
Function Approximation"; Chen and Guestrin 2016). MLlib's ``GBTRegressor`` is not used because it
lacks leaf regularization, median leaf values and per-tree feature sampling, and because it needs
separate passes over the data for every candidate.
"""

from pyspark import cloudpickle

import slotcast

# Pickle the functions that tasks call by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(slotcast)
