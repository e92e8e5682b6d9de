"""Dashboard datasets and analyses of measurement and weather data."""
