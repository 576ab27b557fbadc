"""General building blocks that hold up under hot keys and lost executors."""
