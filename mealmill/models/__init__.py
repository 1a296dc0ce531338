"""Models trained on orders. Parameters that grow with the data are stored as tables."""
