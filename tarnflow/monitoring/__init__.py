"""Platform monitoring reports: consumer lag, topic health, delivery, service logs and dead letters."""
