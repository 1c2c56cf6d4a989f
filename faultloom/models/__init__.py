"""Training, persistence, scoring and explainability for tree models."""
