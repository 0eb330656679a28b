"""Per-job feature engineering and point-in-time feature serving."""
