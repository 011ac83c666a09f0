"""Jobs that write tables: staging, the user sync, wave edits and the planning cycle."""
