"""Domain logic: DataFrame transformations that do not publish any output."""
