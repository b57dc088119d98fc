"""Data sources and sinks: tables, CSV directories, the JSON file store and the topic."""
