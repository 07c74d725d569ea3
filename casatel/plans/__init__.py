"""Whole jobs: each takes (spark, root) plus parameters, reads the tables
under `root` with fixed schemas, and returns a DataFrame. Jobs that store
data write under a `store` folder (by default a new folder inside the
session's shared checkpoint directory)."""
