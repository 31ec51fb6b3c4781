"""NumPy kernels that run inside Spark tasks on one bounded unit of work, such as a ticker or a tile."""
