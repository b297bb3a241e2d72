"""Data splitting, feature encoding, oversampling, training and evaluation for fraud classifiers."""
