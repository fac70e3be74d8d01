"""Analytics on the processed zone: activity, user journeys, forecasts and segments."""
