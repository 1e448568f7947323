"""Message tables and topics, the rule sheet, and alert sinks."""
