"""Data sources and sinks: the store, exports, databases and the receiver."""
