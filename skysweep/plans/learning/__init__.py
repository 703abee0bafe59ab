"""Statistical and machine learning models trained on the capture archive."""
