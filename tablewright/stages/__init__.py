"""MLlib estimators and transformers for preprocessing that is fitted once and saved with the model."""
