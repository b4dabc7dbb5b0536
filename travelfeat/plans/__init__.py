"""End-to-end plans: the daily feature view, its storage and serving, and the model."""
