"""Statistical models that complement the fixed rules: factors, price levels, forecasts and classifiers."""
