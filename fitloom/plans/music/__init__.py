"""Music clips: audio features and genre models."""
