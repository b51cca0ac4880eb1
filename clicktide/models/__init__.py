"""Models trained on the feeds: forecasting, scoring, segmentation and recommendations."""
