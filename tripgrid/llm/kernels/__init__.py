"""Vectorised kernels that run inside Spark tasks, on one batch, shard or tile of bounded size."""
