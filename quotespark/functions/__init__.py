"""Column functions shared by the models: exact prices, exact ratios, labels."""
