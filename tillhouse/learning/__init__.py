"""ML models trained on warehouse data: propensity, segmentation, recommendations and demand."""
