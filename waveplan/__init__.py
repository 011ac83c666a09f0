"""Plan mailbox migrations on Spark: stage exports, sync users, manage waves and report on delegations."""
