"""Request stream: source, routing, report server and stream statistics."""
