"""Price model: time-based splits, gradient boosting, validation, tuning and inference."""
