"""Feature engineering shared by training, backtesting and prediction."""
