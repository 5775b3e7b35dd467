"""Models trained on clinic records for risk scoring, suggestions, segmentation and forecasting."""
