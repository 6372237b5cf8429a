"""Models trained on purchase history to impute missing values and forecast future ones."""
