"""Model features, and the lookup tables fitted on sales to build them."""
