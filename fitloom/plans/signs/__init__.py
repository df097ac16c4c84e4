"""Road signs: image preprocessing and classifiers."""
