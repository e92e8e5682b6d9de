"""Transform raw, revised measurements and weather data into gap-free hourly tables."""
