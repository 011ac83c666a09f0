"""Planning reports on migration candidates, wave assignments and cross-wave delegations."""
