"""End-to-end jobs. Each writes under the ``out`` path, or to scratch space if none is given."""
