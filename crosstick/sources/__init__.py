"""Message sources (archives, captures and Kafka) and JSON parsing."""
