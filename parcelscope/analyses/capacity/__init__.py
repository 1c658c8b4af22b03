"""Station capacity forecasting and expansion planning."""
