"""Models trained on the store. Predictions are deterministic for a given set of documents."""
