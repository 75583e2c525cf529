"""Raw export readers, the versioned cleaned-table store, and sinks."""
