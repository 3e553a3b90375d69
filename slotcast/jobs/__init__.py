"""Jobs that run operators and models, write the results, and report on each run."""
