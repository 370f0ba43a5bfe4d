"""End-to-end jobs that read sources, apply operators, and store and export the results.

Every job is idempotent: a rerun, even after an interruption, gives the result of one clean run.
"""
