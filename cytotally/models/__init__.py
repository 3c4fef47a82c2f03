"""Statistical models of cell composition.

Spark reduces the rows to aggregates whose size is independent of the size of the study. The models
are then solved in NumPy using only those aggregates.
"""
