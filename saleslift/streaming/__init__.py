"""The weekly sales feed read as a stream."""
