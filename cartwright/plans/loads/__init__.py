"""Jobs that load and update the store. All can be safely rerun after an interruption."""
