"""Models trained on orders, baskets and change feeds, each evaluated against a simple baseline."""
