"""DataFrame -> DataFrame building blocks that work on tables and streams alike."""
