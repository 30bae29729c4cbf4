"""Rating models: fitting, tuning, storing and predicting."""
