"""Reading landed log lines and turning them into events."""
