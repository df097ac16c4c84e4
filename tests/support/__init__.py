"""Test helpers: assertions, synthetic inputs and single-machine reference implementations of the jobs."""
