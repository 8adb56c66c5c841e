"""Small NumPy helpers that run inside tasks, each on one case or one block of bounded size."""
