"""End-to-end jobs built from the sources, functions, operators and sinks."""
