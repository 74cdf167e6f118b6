"""Jobs that process the audit log, where services record the start and outcome of every call."""
