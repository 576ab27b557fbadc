"""The incident classifier: features, training, storage, scoring and evaluation."""
