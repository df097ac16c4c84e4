"""Movie ratings: similarities and recommenders."""
