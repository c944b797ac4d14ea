"""Feed declarations and readers."""
