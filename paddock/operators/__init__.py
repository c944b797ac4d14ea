"""DataFrame operators: changes, history, storage, ranking and load checks."""
