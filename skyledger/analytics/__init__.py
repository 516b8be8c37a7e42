"""Climate analytics built on the warehouse models and the raw history."""
