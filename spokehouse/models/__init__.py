"""Statistical models for customer lifetime value and store revenue forecasting."""
