"""Models trained on the event history: risk scoring, forecasting, segmentation and record linkage."""
