"""Job output and state, stored as plain files in directories accessible to all executors."""
