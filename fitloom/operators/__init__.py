"""Generic, dataset-independent DataFrame operators."""
