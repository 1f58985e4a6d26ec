"""Message sources: stored tables, the Kafka topic, binary frames, JSON lines and replays."""
