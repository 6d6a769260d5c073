"""Sequence model training and inference. Spark distributes sites across tasks; NumPy does the computation in each."""
