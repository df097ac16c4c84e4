"""Forest cover: multiclass and rare-class tree models."""
