"""Feature engineering, training and scoring for rider power output models."""
