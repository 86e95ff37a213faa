"""Read-only reports on the event log, features and past runs."""
