"""Graph algorithms implemented as iterative joins, applied to word and zone graphs.

A graph is a DataFrame of `source`, `target` and `weight`, with one row per directed edge. The
driver only collects single rows, which it uses to control iteration.
"""
