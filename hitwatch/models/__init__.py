"""Models trained on request logs: abuse scoring, host segmentation, forecasting and URL templates."""
