"""Where data comes from and goes to: message logs, reference tables, sinks."""
