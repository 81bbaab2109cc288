"""Models for food classification, calorie estimation, segmentation, forecasting and sentiment."""
