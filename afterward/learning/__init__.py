"""Model training, tuning, explanation and scoring."""
