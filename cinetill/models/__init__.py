"""Models trained on the shop's tables: demand forecasts, genre prediction and recommendations."""
