"""Hard negative mining on labeled embeddings, using a tree index over all rows."""
