"""Machine learning models.

A job with an output path ``out`` saves its model to ``<out>/model``. When labels are available, it also writes
evaluation metrics for the model and a simple baseline to the table ``<out>/quality``.
"""
